SELECT rated.scorecard, count(*) AS loans, sum(label)::BIGINT AS defaults, roc_auc,
       max(abs(recall - false_positive_rate)) AS ks,
       avg("precision") FILTER (label = 1 AND roc_auc IS NOT NULL) AS average_precision
FROM {{rated}} AS rated
LEFT JOIN (SELECT scorecard, avg(win) AS roc_auc FROM {{rated_pairs}} GROUP BY ALL)
  USING (scorecard)
JOIN {{roc_curve}} AS curve ON curve.scorecard = rated.scorecard AND threshold = pd
GROUP BY rated.scorecard, roc_auc
