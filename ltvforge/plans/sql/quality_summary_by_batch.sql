-- Per delivered batch: rows, repeated rows, rejects by reason, unknown types and unregistered activity.
WITH {clean_log},
unregistered AS (
    SELECT DISTINCT customer FROM clean
    WHERE type IN ('SITE_VISIT', 'ORDER', 'IMAGE') AND customer IS NOT NULL
      AND customer NOT IN (SELECT customer FROM clean WHERE type = 'CUSTOMER' AND customer IS NOT NULL)
),
per_batch AS (
    SELECT r.batch,
        count(*) FILTER (WHERE r.reason = 'bad_time') AS n_bad_time,
        count(*) FILTER (WHERE r.reason = 'bad_amount') AS n_bad_amount,
        count(*) FILTER (WHERE r.reason IS NULL
            AND r.type NOT IN ('CUSTOMER', 'SITE_VISIT', 'IMAGE', 'ORDER')) AS n_unknown_type,
        count(*) FILTER (WHERE r.reason IS NULL AND r.type IN ('SITE_VISIT', 'ORDER', 'IMAGE')
            AND coalesce(r.customer_id, r.key) IN (SELECT customer FROM unregistered)) AS n_unregistered,
        count(*) AS n_distinct
    FROM reasoned r GROUP BY r.batch
),
raw AS (SELECT batch, count(*) AS n_rows FROM event_log GROUP BY batch)
SELECT raw.batch, raw.n_rows, raw.n_rows - coalesce(p.n_distinct, 0) AS n_repeated,
    CAST(coalesce(p.n_bad_time, 0) AS BIGINT) AS n_bad_time,
    CAST(coalesce(p.n_bad_amount, 0) AS BIGINT) AS n_bad_amount,
    CAST(coalesce(p.n_unknown_type, 0) AS BIGINT) AS n_unknown_type,
    CAST(coalesce(p.n_unregistered, 0) AS BIGINT) AS n_unregistered
FROM raw LEFT JOIN per_batch p USING (batch)
