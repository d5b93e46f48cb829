WITH monthly AS (
  SELECT scorecard, date_trunc('month', make_timestamp(epoch_us(estimated_at)))::DATE AS month,
         count(*) AS estimates, count(*) - count(valid_pd) AS invalid, avg(valid_pd) AS mean_pd,
         quantile_cont(valid_pd, 0.5) AS median_pd, quantile_cont(valid_pd, 0.9) AS p90_pd,
         avg((valid_pd > 0.5)::INT) AS flagged_share
  FROM (SELECT *, CASE WHEN pd BETWEEN 0 AND 1 AND NOT isnan(pd) THEN pd END AS valid_pd
        FROM pd_estimates)
  GROUP BY ALL)
SELECT this.*, previous.mean_pd AS previous_mean_pd
FROM monthly AS this
LEFT JOIN monthly AS previous
  ON previous.scorecard = this.scorecard AND previous.month + INTERVAL 1 MONTH = this.month
