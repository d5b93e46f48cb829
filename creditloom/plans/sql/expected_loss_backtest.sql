SELECT scorecard, count(*) AS loans, sum(pd) AS expected_defaults,
       sum(pd * lgd * balance) AS expected_loss, count(*) FILTER (worst = 1) AS observed_defaults,
       coalesce(sum(loan_amount - recovered), 0) AS realized_loss
FROM {{open_book}}
JOIN lgd_rates USING (sub_grade)
JOIN (SELECT * FROM pd_estimates
      WHERE pd BETWEEN 0 AND 1 AND NOT isnan(pd)
        AND year(make_timestamp(epoch_us(estimated_at))) < 2024
      QUALIFY row_number() OVER (PARTITION BY loan_id, scorecard
                                 ORDER BY estimated_at DESC, estimate_id DESC) = 1) USING (loan_id)
LEFT JOIN {{outcomes_of_2024}} USING (loan_id)
WHERE balance > 0
GROUP BY scorecard
