WITH {clean_log}
SELECT seq, type, verb, key, customer, ts, event_date, week_id, amount, is_new FROM clean
