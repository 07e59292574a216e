WITH {tables_ltv}
SELECT * FROM span_tables
