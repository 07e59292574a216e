WITH {clean_log}, {order_deltas}, {weekly},
joined AS (
    SELECT customer, week_id AS cohort_week FROM clean WHERE type = 'CUSTOMER'
    QUALIFY row_number() OVER (PARTITION BY customer ORDER BY seq) = 1
),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM joined GROUP BY ALL),
cells AS (
    SELECT cohort_week, CAST((week_id - cohort_week) // 7 AS INTEGER) AS weeks_since,
        count(*) FILTER (visits > 0) AS active_customers, CAST(sum(visits) AS BIGINT) AS visits,
        CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
    FROM weekly JOIN joined USING (customer) GROUP BY ALL
)
SELECT a.cohort_week, a.weeks_since, cohort_size, a.active_customers, a.visits, a.revenue,
    CAST(sum(b.revenue) AS DECIMAL(18,2)) AS revenue_to_date,
    CAST(sum(b.revenue) AS DOUBLE) / any_value(cohort_size) AS revenue_per_customer
FROM cells a JOIN sizes USING (cohort_week)
JOIN cells b ON b.cohort_week = a.cohort_week AND b.weeks_since <= a.weeks_since
GROUP BY ALL
