-- One row per loan and validation rule, with whether the loan breaks it.
SELECT loan_id, loan_status, rule, coalesce(broken, FALSE) AS broken
FROM (SELECT loan_id, loan_status,
             coalesce(loan_status, '') NOT IN (SELECT loan_status FROM {{status_labels}})
               AS unknown_status,
             coalesce(application_type, '') NOT IN ('joint', 'individual')
               AS unknown_application_type,
             coalesce(grade, '') NOT IN ('A', 'B', 'C', 'D', 'E', 'F', 'G') AS unknown_grade,
             application_type = 'joint' AND joint_values < 3 AS joint_missing,
             application_type = 'individual' AND joint_values > 0 AS joint_stray,
             list_count([annual_income, interest_rate, installment, delinq_2y, inquiries_last_12m,
                         total_credit_limit, total_credit_utilized, num_accounts_30d_past_due,
                         loan_amount, term]) < 10 AS unfilled_null,
             months_since_last_delinq >= 999 OR months_since_90d_late >= 999
               OR months_since_last_credit_inquiry >= 999 AS sentinel_clash,
             loan_id NOT IN (SELECT lowest FROM (SELECT min(loan_id) AS lowest, * EXCLUDE (loan_id)
                                                 FROM {{clean_loans}} GROUP BY ALL))
               AS repeated_loan
      FROM (SELECT *, (annual_income_joint IS NOT NULL)::INT
                      + (verification_income_joint IS NOT NULL)::INT
                      + (debt_to_income_joint IS NOT NULL)::INT AS joint_values
            FROM {{clean_loans}}))
     UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (loan_id, loan_status))))
