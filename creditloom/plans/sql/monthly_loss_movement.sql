WITH instants AS (
  SELECT step, TIMESTAMP '2024-01-01' + to_months(step::INT) AS instant FROM range(16) AS t(step)),
reported AS (
  SELECT loan_id, step, balance FROM {{counted}} JOIN instants ON utc < instant
  QUALIFY row_number() OVER (PARTITION BY loan_id, step ORDER BY utc DESC) = 1),
rated AS (
  SELECT loan_id, step, pd
  FROM pd_estimates JOIN instants ON make_timestamp(epoch_us(estimated_at)) < instant
  WHERE pd BETWEEN 0 AND 1 AND NOT isnan(pd)
  QUALIFY row_number() OVER (PARTITION BY loan_id, step
                             ORDER BY estimated_at DESC, estimate_id DESC) = 1),
priced AS MATERIALIZED (
  SELECT loan_id, sub_grade, step, pd,
         if(reported.loan_id IS NULL, book.balance, reported.balance) AS owed
  FROM {{clean_loans}} AS book JOIN rated USING (loan_id) LEFT JOIN reported USING (loan_id, step)
  WHERE owed > 0),
moves AS (
  SELECT sub_grade, step, a.pd AS old_pd, a.owed AS old_owed, b.pd AS new_pd, b.owed AS new_owed
  FROM priced AS a
  FULL JOIN (SELECT * REPLACE (step - 1 AS step) FROM priced) AS b USING (loan_id, sub_grade, step))
SELECT sub_grade, instant::DATE AS month,
       coalesce(sum(old_pd * lgd * old_owed), 0) AS opening_loss,
       coalesce(sum(new_pd * lgd * new_owed) FILTER (old_pd IS NULL), 0) AS entered,
       coalesce(sum(old_pd * lgd * old_owed) FILTER (new_pd IS NULL), 0) AS released,
       coalesce(sum(old_pd * lgd * (new_owed - old_owed)), 0) AS balance_effect,
       coalesce(sum((new_pd - old_pd) * lgd * new_owed), 0) AS pd_effect,
       coalesce(sum(new_pd * lgd * new_owed), 0) AS closing_loss
FROM lgd_rates JOIN instants ON step < 15 LEFT JOIN moves USING (sub_grade, step)
GROUP BY sub_grade, instant
