SELECT loan_id, COLUMNS('_joint$') FROM loans
