WITH {clean_log}
SELECT seq, event_date, week_id AS monday_week,
    CAST(ts AS DATE) - CAST(dayofweek(CAST(ts AS DATE)) AS INTEGER) AS sunday_week
FROM clean
