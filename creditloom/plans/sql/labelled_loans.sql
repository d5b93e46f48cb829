SELECT loans.*, coalesce(cohort."default", 0) AS "default"
FROM loans LEFT JOIN {{cohort}} AS cohort USING (loan_id)
