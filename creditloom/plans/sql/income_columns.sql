SELECT loan_id, application_type, annual_income, annual_income_joint, verified_income,
       verification_income_joint, loan_amount, loan_status
FROM loans
