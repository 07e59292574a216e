WITH {clean_log},
tried AS (
    SELECT *,
        CASE WHEN time_ok THEN event_time ELSE regexp_replace(regexp_replace(regexp_replace(event_time,
            '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{2}-\d{2}) (\d)', '\1T\2'), '(T\d{2}:\d{2}:\d{2})(Z|[+-])', '\1.000\2')
        END AS new_time,
        regexp_replace(total_amount, '^\s+|\s+$', '', 'g') AS bare_amount
    FROM reasoned WHERE reason IS NOT NULL
),
changed AS (
    SELECT *,
        CASE
            WHEN type IS DISTINCT FROM 'ORDER' OR parsed_amount IS NOT NULL THEN total_amount
            WHEN regexp_full_match(bare_amount, '[^\d,.]*[1-9]\d{0,2}(,\d{3})+(\.\d*)?[^\d,.]*') THEN replace(bare_amount, ',', '')
            ELSE bare_amount
        END AS new_amount
    FROM tried
),
judged AS (
    SELECT *,
        coalesce(regexp_full_match(new_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|[+-]\d{2}:\d{2}|[+-]\d{4})')
            AND TRY_CAST(new_time AS TIMESTAMPTZ) IS NOT NULL, false)
        AND (type IS DISTINCT FROM 'ORDER' OR coalesce(
            regexp_full_match(regexp_replace(trim(new_amount, 'USD'), '^\s+|\s+$', '', 'g'), '([+-]?(\d+(\.\d*)?|\.\d+))?'), false)
        ) AS is_repaired
    FROM changed
)
SELECT seq, reason, is_repaired,
    CASE WHEN is_repaired THEN new_time ELSE event_time END AS event_time,
    CASE WHEN is_repaired THEN new_amount ELSE total_amount END AS total_amount
FROM judged
