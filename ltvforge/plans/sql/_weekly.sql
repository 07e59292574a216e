weekly AS (
    SELECT customer, week_id, CAST(sum(v) AS BIGINT) AS visits, CAST(sum(r) AS DECIMAL(18,2)) AS revenue
    FROM (
        SELECT customer, week_id, 1 AS v, CAST(0 AS DECIMAL(18,2)) AS r FROM {visit_source} WHERE type = 'SITE_VISIT'
        UNION ALL
        SELECT customer, week_id, 0 AS v, delta AS r FROM kept_deltas
    ) GROUP BY customer, week_id
)
