WITH placements AS (
  SELECT scorecard, bad_id IS NULL AS is_good, avg(win) AS share
  FROM {{rated_pairs}} GROUP BY GROUPING SETS ((scorecard, bad_id), (scorecard, good_id))),
errors AS (
  SELECT scorecard, avg(auc) AS roc_auc,
         greatest(roc_auc - 1.959963984540054 * sqrt(sum(variance)), 0) AS auc_low,
         least(roc_auc + 1.959963984540054 * sqrt(sum(variance)), 1) AS auc_high
  FROM (SELECT scorecard, avg(share) AS auc, var_samp(share) / count(*) AS variance
        FROM placements GROUP BY scorecard, is_good)
  GROUP BY scorecard HAVING count(variance) = 2)
SELECT scorecard, count(*) AS loans, sum(label)::BIGINT AS defaults, roc_auc, auc_low, auc_high
FROM {{rated}} LEFT JOIN errors USING (scorecard)
GROUP BY ALL
