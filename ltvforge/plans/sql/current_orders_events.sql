WITH {clean_log},
o AS (SELECT * FROM clean WHERE type = 'ORDER'),
agg AS (SELECT customer, key, count(*) AS n_events FROM o GROUP BY customer, key),
last_event AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY customer, key ORDER BY seq DESC) = 1),
last_new AS (SELECT * FROM o WHERE is_new QUALIFY row_number() OVER (PARTITION BY customer, key ORDER BY seq DESC) = 1)
SELECT agg.customer, agg.key AS order_id, n.event_time AS order_date,
    CASE WHEN NOT l.is_new THEN l.event_time END AS update_date, l.amount, agg.n_events
FROM agg JOIN last_event l USING (customer, key) LEFT JOIN last_new n USING (customer, key)
