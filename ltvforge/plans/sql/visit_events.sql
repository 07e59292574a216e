WITH {clean_log}
SELECT seq, customer, key AS page_id, event_time AS effective_date, ts, week_id, tags
FROM clean WHERE type = 'SITE_VISIT'
