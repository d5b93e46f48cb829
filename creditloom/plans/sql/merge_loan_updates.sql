SELECT DISTINCT ON (loan_id) loan_id, loan_status, balance, paid_total, paid_principal,
       paid_interest, paid_late_fees, update_id, effective_at
FROM (SELECT * FROM loans
      UNION ALL BY NAME
      SELECT * FROM loan_updates SEMI JOIN loans USING (loan_id))
ORDER BY effective_at DESC NULLS LAST, update_id DESC
