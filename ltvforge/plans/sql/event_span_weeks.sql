WITH {clean_log}, {span}
SELECT CASE WHEN (SELECT count(*) FROM clean) > 0 THEN span_weeks END AS span_weeks FROM span
