registered AS (
    SELECT customer AS customer_id, seq AS first_seq FROM clean WHERE type = 'CUSTOMER'
    QUALIFY row_number() OVER (PARTITION BY customer ORDER BY {order_by}) = 1
),
stats AS (
    SELECT customer AS customer_id,
        sum(CASE WHEN visits > 0 THEN (CAST(revenue * 100 AS BIGINT) * 10000000) // visits END) AS s_fixed,
        sum(visits) AS v
    FROM weekly GROUP BY customer
),
ltv AS (
    SELECT r.customer_id, r.first_seq,
        (CAST(coalesce(s.s_fixed, 0) AS DOUBLE) / 1e9) / sp.span_weeks AS weekly_rev_per_visits_revenue,
        CAST(coalesce(s.v, 0) AS BIGINT) / sp.span_weeks AS weekly_average_visits,
        ((CAST(coalesce(s.s_fixed, 0) AS DOUBLE) / 1e9) / sp.span_weeks)
          * (CAST(coalesce(s.v, 0) AS BIGINT) / sp.span_weeks) * 52 * 10 AS ltv
    FROM registered r LEFT JOIN stats s USING (customer_id) CROSS JOIN span sp
)
