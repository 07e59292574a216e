WITH {tables_ltv}
SELECT CAST(row_number() OVER (ORDER BY ltv DESC NULLS LAST, customer_id) AS INTEGER) AS rank, customer_id, ltv
FROM tables_ltv ORDER BY ltv DESC NULLS LAST, customer_id LIMIT 1
