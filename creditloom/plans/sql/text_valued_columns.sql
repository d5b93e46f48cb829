SELECT loan_id, emp_title, state, homeownership, verified_income, verification_income_joint,
       loan_purpose, application_type, grade, sub_grade, issue_month, loan_status,
       initial_listing_status, disbursement_method
FROM loans
