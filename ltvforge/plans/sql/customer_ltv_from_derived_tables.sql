-- Tables-profile lifetime value over site visits and order versions derived from the log.
WITH {clean_log},
derived_visits AS (
    SELECT customer AS customer_id, ts AS visit_time, key AS page_id, tags FROM clean WHERE type = 'SITE_VISIT'
),
derived_versions AS (
    SELECT key AS order_id, CAST(row_number() OVER (PARTITION BY key ORDER BY seq) AS INTEGER) AS version,
        ts AS order_time, customer AS customer_id, amount
    FROM clean WHERE type = 'ORDER'
),
{tables_ltv}
SELECT * FROM tables_ltv
