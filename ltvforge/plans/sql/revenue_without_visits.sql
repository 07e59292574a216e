-- Revenue booked in weeks without a visit, under both profiles.
WITH {clean_log}, {order_deltas}, {weekly}, {tables_ltv}
SELECT 'events' AS profile, customer AS customer_id, week_id, revenue
FROM weekly WHERE visits = 0 AND revenue <> 0
UNION ALL
SELECT 'tables', r.customer_id, r.week_id, r.revenue
FROM weekly_revenue r
WHERE r.revenue IS NOT NULL AND r.revenue <> 0
  AND NOT EXISTS (SELECT 1 FROM weekly_visits v WHERE v.customer_id = r.customer_id AND v.week_id = r.week_id)
