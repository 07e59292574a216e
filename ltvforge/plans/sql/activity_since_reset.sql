WITH {clean_log},
resets AS (SELECT customer, max(seq) AS reset_seq FROM clean WHERE type = 'CUSTOMER' GROUP BY customer)
SELECT c.seq, c.type, c.customer, c.key, c.week_id
FROM clean c JOIN resets r USING (customer)
WHERE c.type IN ('SITE_VISIT', 'ORDER', 'IMAGE') AND c.seq > r.reset_seq
