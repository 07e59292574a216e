WITH {tables_ltv}
SELECT * FROM visit_weeks
