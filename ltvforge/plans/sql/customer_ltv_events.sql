WITH {clean_log}, {order_deltas}, {weekly}, {span}, {ltv_events}
SELECT * FROM ltv
