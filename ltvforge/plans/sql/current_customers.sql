WITH {clean_log},
c AS (SELECT * FROM clean WHERE type = 'CUSTOMER'),
agg AS (SELECT customer, min(seq) AS first_seq, count(*) AS n_profile_events FROM c GROUP BY customer),
last_event AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY customer ORDER BY seq DESC) = 1),
first_event AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY customer ORDER BY seq) = 1)
SELECT agg.customer AS customer_id, f.event_time AS created_at,
    CASE WHEN l.verb = 'UPDATE' THEN l.event_date END AS updated_at,
    l.last_name, l.adr_city AS city, l.adr_state AS state, agg.first_seq, agg.n_profile_events
FROM agg JOIN last_event l USING (customer) JOIN first_event f USING (customer)
