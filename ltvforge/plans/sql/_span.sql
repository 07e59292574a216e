first_row AS (SELECT ts, event_date FROM clean ORDER BY ts, seq LIMIT 1),
last_row AS (SELECT ts, event_date FROM clean ORDER BY ts DESC, seq LIMIT 1),
span AS (
    SELECT CAST(greatest(
        ((epoch_us(b.ts) - epoch_us(a.ts)) // 86400000000
          + (isodow(a.event_date) - 1) + 1 + (isodow(b.event_date) - 1) + 1) // 7, 1) AS BIGINT) AS span_weeks
    FROM (SELECT 1 AS one) d LEFT JOIN first_row a ON true LEFT JOIN last_row b ON true
)
