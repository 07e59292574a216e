-- Ids with clean activity and no clean CUSTOMER event, with their counts and booked revenue.
WITH {clean_log}, {order_deltas},
active AS (
    SELECT customer,
        count(*) FILTER (WHERE type = 'SITE_VISIT') AS n_visits,
        count(*) FILTER (WHERE type = 'ORDER') AS n_orders,
        count(*) FILTER (WHERE type = 'IMAGE') AS n_images
    FROM clean WHERE type IN ('SITE_VISIT', 'ORDER', 'IMAGE') AND customer IS NOT NULL
    GROUP BY customer
),
revenue AS (SELECT customer, sum(delta) AS revenue FROM kept_deltas GROUP BY customer)
SELECT a.customer, a.n_visits, a.n_orders, a.n_images,
    CAST(coalesce(r.revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM active a LEFT JOIN revenue r USING (customer)
WHERE a.customer NOT IN (SELECT customer FROM clean WHERE type = 'CUSTOMER' AND customer IS NOT NULL)
