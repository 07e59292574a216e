WITH {clean_log},
visits AS (
    SELECT seq, customer, key AS page_id,
        CASE WHEN starts_with(trim(tags), '{') THEN '[' || trim(tags) || ']' ELSE trim(tags) END AS w
    FROM clean WHERE type = 'SITE_VISIT'
),
arrays AS (
    SELECT * FROM visits WHERE json_valid(w) AND json_type(w) = 'ARRAY'
),
elements AS (
    SELECT seq, customer, page_id, CAST(pos AS INTEGER) AS pos, json_extract(w, CAST(pos AS BIGINT)) AS el
    FROM (SELECT *, unnest(range(CAST(json_array_length(w) AS BIGINT))) AS pos FROM arrays)
),
objects AS (
    SELECT *, unnest(json_keys(el)) AS tag_key FROM elements WHERE json_type(el) = 'OBJECT'
),
pairs AS (
    SELECT DISTINCT seq, tag_key, tag_value FROM (
        SELECT seq, customer, page_id, pos, tag_key,
            CASE WHEN json_type(el -> tag_key) = 'VARCHAR' THEN el ->> tag_key
                 ELSE CAST(el -> tag_key AS VARCHAR) END AS tag_value
        FROM objects
    )
),
placed AS (
    SELECT customer, key, first(ts ORDER BY seq) AS ts, first(amount ORDER BY seq DESC) AS amount
    FROM clean WHERE type = 'ORDER' GROUP BY customer, key
),
credited AS (
    SELECT p.customer, p.key, any_value(p.amount) AS amount, max((v.ts, v.seq)) FILTER (v.seq IS NOT NULL) AS visit
    FROM placed p LEFT JOIN clean v ON v.type = 'SITE_VISIT' AND v.customer = p.customer AND v.ts <= p.ts
    GROUP BY p.customer, p.key
),
per_visit AS (SELECT visit[2] AS seq, count(*) AS n_orders, sum(amount) AS revenue FROM credited GROUP BY ALL),
rows AS (
    SELECT tag_key, tag_value, 1 AS n_visits, n_orders, revenue
    FROM clean c LEFT JOIN pairs USING (seq) LEFT JOIN per_visit USING (seq) WHERE c.type = 'SITE_VISIT'
    UNION ALL SELECT NULL, NULL, 0, n_orders, revenue FROM per_visit WHERE seq IS NULL
    UNION ALL SELECT NULL, NULL, 0, 0, 0
)
SELECT tag_key, tag_value, CAST(sum(n_visits) AS BIGINT) AS n_visits, CAST(coalesce(sum(n_orders), 0) AS BIGINT) AS n_orders,
    CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM rows GROUP BY tag_key, tag_value
