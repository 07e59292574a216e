WITH {clean_log},
orders AS (
    SELECT customer, key, first(ts ORDER BY seq) AS placed, last(amount ORDER BY seq) AS amount
    FROM clean WHERE type = 'ORDER' GROUP BY customer, key
),
habits AS (
    SELECT customer AS customer_id, (SELECT epoch_us(max(ts)) FROM clean) - epoch_us(max(placed)) AS age,
        count(*) AS n_orders, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
    FROM orders WHERE customer IN (SELECT customer FROM clean WHERE type = 'CUSTOMER') GROUP BY customer
),
days AS (SELECT customer_id, age // 86400000000 AS recency_days, n_orders, revenue FROM habits)
SELECT customer_id, recency_days, n_orders, revenue,
    1 + 5 * (SELECT count(*) FROM days w WHERE w.recency_days > d.recency_days) // (SELECT count(*) FROM days) AS recency_score,
    1 + 5 * (SELECT count(*) FROM days w WHERE w.n_orders < d.n_orders) // (SELECT count(*) FROM days) AS frequency_score,
    1 + 5 * (SELECT count(*) FROM days w WHERE w.revenue < d.revenue) // (SELECT count(*) FROM days) AS revenue_score
FROM days d
