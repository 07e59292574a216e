WITH {clean_log}
SELECT seq, customer, key AS order_id, verb, is_new, ts, week_id, amount
FROM clean WHERE type = 'ORDER'
