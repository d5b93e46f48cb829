SELECT * EXCLUDE (loan_status) FROM {{labelled_loans}} SEMI JOIN {{cohort}} USING (loan_id)
