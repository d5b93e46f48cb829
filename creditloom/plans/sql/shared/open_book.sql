-- The loans that are still running.
SELECT * FROM {{clean_loans}} WHERE loan_status IN ('Current', 'In Grace Period')
