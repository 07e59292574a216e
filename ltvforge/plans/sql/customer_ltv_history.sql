WITH {clean_log}, {order_deltas}, {weekly},
weeks AS (SELECT DISTINCT week_id FROM clean),
so_far AS (SELECT w.week_id AS as_of, c.ts, c.seq, c.event_date FROM weeks w JOIN clean c ON c.week_id <= w.week_id),
bounds AS (
    SELECT as_of, first(ts ORDER BY ts, seq) AS a, first(event_date ORDER BY ts, seq) AS a_date,
        first(ts ORDER BY ts DESC, seq) AS b, first(event_date ORDER BY ts DESC, seq) AS b_date
    FROM so_far GROUP BY as_of
),
spans AS (
    SELECT as_of, CAST(greatest(((epoch_us(b) - epoch_us(a)) // 86400000000 + isodow(a_date) + isodow(b_date)) // 7, 1) AS BIGINT) AS span_weeks
    FROM bounds
),
registered AS (SELECT customer, min(week_id) AS since FROM clean WHERE type = 'CUSTOMER' GROUP BY customer),
sums AS (
    SELECT s.as_of, r.customer, s.span_weeks, coalesce(sum(w.visits), 0) AS v,
        coalesce(sum(CASE WHEN w.visits > 0 THEN (CAST(w.revenue * 100 AS BIGINT) * 10000000) // w.visits END), 0) AS s_fixed
    FROM spans s JOIN registered r ON r.since <= s.as_of
    LEFT JOIN weekly w ON w.customer = r.customer AND w.week_id <= s.as_of
    GROUP BY ALL
)
SELECT as_of AS week_id, customer AS customer_id, span_weeks,
    ((CAST(s_fixed AS DOUBLE) / 1e9) / span_weeks) * (CAST(v AS BIGINT) / span_weeks) * 52 * 10 AS ltv
FROM sums
