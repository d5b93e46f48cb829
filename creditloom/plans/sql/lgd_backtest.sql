SELECT sub_grade, count(*) AS defaults, count(loss) AS settled,
       count(loss) FILTER (outcome = 'written_off') AS written_off,
       coalesce(sum(loss), 0) AS loss,
       sum(d.loss) / sum(ead) FILTER (d.loss IS NOT NULL) AS realized_lgd,
       sum(d.loss) FILTER (outcome = 'written_off')
           / sum(ead) FILTER (outcome = 'written_off' AND d.loss IS NOT NULL) AS written_off_lgd,
       any_value(lgd_rates.lgd) AS assumed_lgd
FROM {{realized_default_losses}} d JOIN loans USING (loan_id) LEFT JOIN lgd_rates USING (sub_grade)
GROUP BY sub_grade
