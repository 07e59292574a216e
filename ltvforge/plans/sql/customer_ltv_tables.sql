WITH {tables_ltv}
SELECT * FROM tables_ltv
