SELECT DISTINCT estimate_id, update_id, loan_id, scorecard, pd, loan_status,
       (epoch_us(effective_at) - epoch_us(estimated_at)) // 86400000000 AS days_to_default
FROM pd_estimates JOIN loan_updates USING (loan_id) JOIN {{status_labels}} USING (loan_status)
WHERE pd BETWEEN 0 AND 1 AND NOT isnan(pd) AND label = 1
  AND epoch_us(effective_at) - epoch_us(estimated_at) BETWEEN 1 AND 365 * 86400000000
