WITH {clean_log}
SELECT customer, key AS image_id, event_date AS upload_date, camera_make, camera_model
FROM clean WHERE type = 'IMAGE'
QUALIFY row_number() OVER (PARTITION BY customer, key ORDER BY seq DESC) = 1
