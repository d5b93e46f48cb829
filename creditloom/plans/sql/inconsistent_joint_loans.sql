SELECT * FROM {{clean_loans}}
WHERE loan_id IN (SELECT loan_id FROM {{rule_checks}} WHERE broken AND rule LIKE 'joint%')
