WITH {tables_ltv}
SELECT * FROM version_deltas
