WITH {clean_log}
SELECT seq, customer, key AS image_id, event_date AS upload_date,
    struct_pack(camera_make := camera_make, camera_model := camera_model) AS camera_data
FROM clean WHERE type = 'IMAGE'
