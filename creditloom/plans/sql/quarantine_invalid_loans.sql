SELECT loan_id, loan_status, list(rule ORDER BY rule) AS broken_rules
FROM {{rule_checks}}
WHERE broken
GROUP BY loan_id, loan_status
