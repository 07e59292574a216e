WITH {tables_ltv}
SELECT * FROM weekly_revenue
