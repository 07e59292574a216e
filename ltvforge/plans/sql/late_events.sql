-- Clean events timed earlier than an event that arrived before them.
WITH {clean_log},
running AS (
    SELECT seq, type, customer, ts,
        max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
    FROM clean
)
SELECT seq, type, customer, ts, (epoch_us(high) - epoch_us(ts)) / 1e6 AS lateness_seconds
FROM running WHERE ts < high
