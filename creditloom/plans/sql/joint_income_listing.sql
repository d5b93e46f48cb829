SELECT loan_id,
       row_number() OVER (ORDER BY annual_income_joint DESC, annual_income DESC NULLS LAST, loan_id)
         AS position,
       application_type, annual_income, annual_income_joint, verified_income,
       verification_income_joint, loan_amount, loan_status
FROM {{cohort}}
WHERE annual_income_joint IS NOT NULL
