-- Each scorecard's latest valid estimate of each resolved loan.
SELECT scorecard, loan_id, state, pd, "default" AS label
FROM pd_estimates JOIN {{cohort}} USING (loan_id)
WHERE pd BETWEEN 0 AND 1 AND NOT isnan(pd)
QUALIFY row_number() OVER (PARTITION BY loan_id, scorecard
                           ORDER BY estimated_at DESC, estimate_id DESC) = 1
