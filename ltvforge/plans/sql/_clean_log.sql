-- Shared prefix: the de-duplicated, checked and typed event log.
distinct_log AS (
    SELECT * FROM event_log
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY batch) = 1
),
amount_text AS (
    SELECT *, regexp_replace(trim(total_amount, 'USD'), '^\s+|\s+$', '', 'g') AS amount_txt
    FROM distinct_log
),
checked AS (
    SELECT *,
        CASE
            WHEN amount_txt = '' THEN CAST(0 AS DECIMAL(18,2))
            WHEN regexp_full_match(amount_txt, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(amount_txt AS DECIMAL(18,2))
        END AS parsed_amount,
        coalesce(
            regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|[+-]\d{2}:\d{2}|[+-]\d{4})')
            AND TRY_CAST(event_time AS TIMESTAMPTZ) IS NOT NULL,
            false) AS time_ok
    FROM amount_text
),
reasoned AS (
    SELECT *,
        CASE
            WHEN NOT time_ok THEN 'bad_time'
            WHEN type = 'ORDER' AND parsed_amount IS NULL THEN 'bad_amount'
        END AS reason
    FROM checked
),
typed AS (
    SELECT seq, type, verb, key, coalesce(customer_id, key) AS customer,
        timezone('UTC', TRY_CAST(event_time AS TIMESTAMPTZ)) AS ts,
        TRY_CAST(substr(event_time, 1, 10) AS DATE) AS event_date,
        CASE WHEN type = 'ORDER' THEN parsed_amount END AS amount,
        coalesce(verb = 'NEW', false) AS is_new,
        last_name, adr_city, adr_state, tags, camera_make, camera_model, total_amount,
        event_time, customer_id, batch
    FROM reasoned WHERE reason IS NULL
),
clean AS (
    SELECT *,
        event_date - CAST(isodow(event_date) AS INTEGER) AS week_id
    FROM typed
)
