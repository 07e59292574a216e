-- The site_visits table derived from clean SITE_VISIT events.
WITH {clean_log}
SELECT customer AS customer_id, ts AS visit_time, key AS page_id, tags FROM clean WHERE type = 'SITE_VISIT'
