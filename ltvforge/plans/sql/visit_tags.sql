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
)
SELECT seq, customer, page_id, pos, tag_key,
    CASE WHEN json_type(el -> tag_key) = 'VARCHAR' THEN el ->> tag_key
         ELSE CAST(el -> tag_key AS VARCHAR) END AS tag_value
FROM objects
