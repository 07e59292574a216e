WITH {clean_log}
SELECT seq, total_amount, parsed_amount AS amount, parsed_amount IS NOT NULL AS ok
FROM checked WHERE type = 'ORDER'
