WITH {clean_log}
SELECT customer AS customer_id,
    CAST(row_number() OVER w AS INTEGER) AS version, seq, last_name, adr_city AS city, adr_state AS state,
    ts AS valid_from, lead(ts) OVER w AS valid_to, lead(seq) OVER w IS NULL AS is_current
FROM clean WHERE type = 'CUSTOMER'
WINDOW w AS (PARTITION BY customer ORDER BY seq)
