SELECT loan_id, opening.effective_at AS defaulted_at, opening.balance AS ead,
       CASE closing.loan_status WHEN 'Fully Paid' THEN 'repaid'
            WHEN 'Charged Off' THEN 'written_off' ELSE 'pending' END AS outcome,
       CASE outcome WHEN 'repaid' THEN 0
            WHEN 'written_off' THEN loan_amount - closing.paid_principal END AS loss,
       loss / ead AS lgd
FROM loans
JOIN (SELECT DISTINCT ON (loan_id) * FROM {{counted}} WHERE label = 1 AND balance > 0
      ORDER BY effective_at) AS opening USING (loan_id)
JOIN (SELECT DISTINCT ON (loan_id) * FROM {{counted}} ORDER BY effective_at DESC) AS closing
  USING (loan_id)
