WITH {clean_log}, {order_deltas}, {weekly}, {span}, {ltv_events}
SELECT CAST(row_number() OVER (ORDER BY ltv DESC, first_seq) AS INTEGER) AS rank, customer_id, ltv
FROM ltv ORDER BY ltv DESC, first_seq LIMIT 10
