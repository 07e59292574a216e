WITH {clean_log}
SELECT seq, customer, event_time,
    CASE WHEN verb = 'UPDATE' THEN event_date END AS updated_at,
    last_name, struct_pack(city := adr_city, state := adr_state) AS address
FROM clean WHERE type = 'CUSTOMER'
