SELECT * FROM loans SEMI JOIN {{cohort}} USING (loan_id)
