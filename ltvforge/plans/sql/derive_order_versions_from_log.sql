-- The versioned orders table derived from clean ORDER events, one version per event.
WITH {clean_log}
SELECT key AS order_id, CAST(row_number() OVER (PARTITION BY key ORDER BY seq) AS INTEGER) AS version,
    ts AS order_time, customer AS customer_id, amount
FROM clean WHERE type = 'ORDER'
