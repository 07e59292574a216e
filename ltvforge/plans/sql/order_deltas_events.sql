WITH {clean_log}, {order_deltas}
SELECT * FROM kept_deltas
