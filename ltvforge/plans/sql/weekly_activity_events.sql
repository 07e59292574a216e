WITH {clean_log}, {order_deltas}, {weekly}
SELECT * FROM weekly
