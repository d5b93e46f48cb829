SELECT * EXCLUDE (balance, paid_total, paid_principal, paid_interest, paid_late_fees) FROM loans
