WITH d AS (SELECT DISTINCT * FROM order_versions),
bounds AS (
    SELECT order_id, max(version) AS top_version, min(version) AS low_version,
        count(DISTINCT version) AS n_versions
    FROM d GROUP BY order_id
),
low AS (
    SELECT d.order_id, min(d.order_time) AS first_time
    FROM d JOIN bounds b ON d.order_id = b.order_id AND d.version = b.low_version GROUP BY d.order_id
),
top AS (
    SELECT d.order_id, d.version, count(*) AS n_rows, min(d.order_time) AS order_time,
        min(d.customer_id) AS customer_id, min(d.amount) AS amount
    FROM d JOIN bounds b ON d.order_id = b.order_id AND d.version = b.top_version
    GROUP BY d.order_id, d.version
)
SELECT t.order_id, t.version, CASE WHEN t.n_rows = 1 THEN t.order_time END AS order_time, t.customer_id,
    CASE WHEN t.n_rows = 1 THEN t.amount END AS amount, l.first_time, b.n_versions, t.n_rows > 1 AS ambiguous
FROM top t JOIN low l USING (order_id) JOIN bounds b USING (order_id)
