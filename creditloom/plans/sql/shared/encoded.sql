-- The rows of "raw" encoded with the cohort's medians and levels.
WITH encoder AS MATERIALIZED {{fit_feature_encoder}}
SELECT id,
       coalesce(emp_length, (SELECT median FROM encoder WHERE column_name = 'emp_length'))
         AS emp_length,
       annual_income,
       coalesce(debt_to_income, (SELECT median FROM encoder WHERE column_name = 'debt_to_income'))
         AS debt_to_income,
       coalesce(annual_income_joint, 0) AS annual_income_joint,
       coalesce(debt_to_income_joint, 0) AS debt_to_income_joint,
       delinq_2y, coalesce(months_since_last_delinq, 999) AS months_since_last_delinq,
       inquiries_last_12m, total_credit_limit, total_credit_utilized,
       coalesce(months_since_90d_late, 999) AS months_since_90d_late,
       coalesce(months_since_last_credit_inquiry, 999) AS months_since_last_credit_inquiry,
       coalesce(num_accounts_120d_past_due, 0) AS num_accounts_120d_past_due,
       num_accounts_30d_past_due, loan_amount, term, interest_rate, installment,
       list_position(['A', 'B', 'C', 'D', 'E', 'F', 'G'], grade)::BIGINT AS grade, "default",
       (application_type IS NOT DISTINCT FROM 'joint')::BIGINT AS is_joint_app,
       (raw.months_since_last_delinq IS NOT NULL)::BIGINT AS ever_delinquent,
       (raw.months_since_90d_late IS NOT NULL)::BIGINT AS ever_90d_late,
       coalesce(indicators, []) AS indicators
FROM raw
LEFT JOIN (SELECT id, list(indicator ORDER BY indicator) AS indicators
           FROM {{category_cells}} JOIN encoder USING (column_name, level)
           WHERE indicator IS NOT NULL GROUP BY id) USING (id)
