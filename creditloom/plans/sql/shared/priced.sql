-- The loans with a balance, each with its latest valid estimate and its loss rate.
SELECT loan_id, state, grade, estimate_id, estimated_at, pd, lgd, balance AS ead,
       pd * lgd * balance AS loss
FROM {{clean_loans}}
LEFT JOIN (SELECT * FROM pd_estimates WHERE pd BETWEEN 0 AND 1 AND NOT isnan(pd)
           QUALIFY row_number() OVER (PARTITION BY loan_id
                                      ORDER BY estimated_at DESC, estimate_id DESC) = 1)
  USING (loan_id)
LEFT JOIN lgd_rates USING (sub_grade)
WHERE balance > 0
