visit_rows AS (
    SELECT DISTINCT customer_id, visit_time,
        CAST(timezone('UTC', visit_time) AS DATE)
          - CAST(dayofweek(CAST(timezone('UTC', visit_time) AS DATE)) AS INTEGER) AS week_id
    FROM {site_visits}
),
weekly_visits AS (
    SELECT customer_id, week_id, count(*) AS visits FROM visit_rows GROUP BY customer_id, week_id
),
span_tables AS (
    SELECT CAST((max(week_id) - min(week_id)) // 7 AS BIGINT) AS span_weeks FROM weekly_visits
),
ov_distinct AS (SELECT DISTINCT * FROM {order_versions}),
ov_unique AS (
    SELECT * FROM ov_distinct QUALIFY count(*) OVER (PARTITION BY order_id, version) = 1
),
version_deltas AS (
    SELECT u.order_id, u.version, u.customer_id,
        CAST(timezone('UTC', u.order_time) AS DATE)
          - CAST(dayofweek(CAST(timezone('UTC', u.order_time) AS DATE)) AS INTEGER) AS week_id,
        u.amount,
        CAST(CASE WHEN p.amount IS NOT NULL AND u.amount IS NOT NULL THEN u.amount - p.amount
                  ELSE u.amount END AS DECIMAL(18,2)) AS delta
    FROM ov_unique u LEFT JOIN ov_unique p ON p.order_id = u.order_id AND p.version = u.version - 1
),
weekly_revenue AS (
    SELECT customer_id, week_id, CAST(sum(delta) AS DECIMAL(18,2)) AS revenue
    FROM version_deltas GROUP BY customer_id, week_id
),
visit_weeks AS (
    SELECT v.customer_id, v.week_id, v.visits, r.revenue
    FROM weekly_visits v LEFT JOIN weekly_revenue r USING (customer_id, week_id)
),
tables_ltv AS (
    SELECT customer_id,
        ((CAST(sum(CASE WHEN revenue IS NOT NULL THEN (CAST(revenue * 100 AS BIGINT) * 10000000) // visits END) AS DOUBLE) / 1e9)
          / nullif(max(sp.span_weeks), 0))
        * (sum(visits) / nullif(max(sp.span_weeks), 0)) * 52 * 10 AS ltv
    FROM visit_weeks CROSS JOIN span_tables sp GROUP BY customer_id
)
