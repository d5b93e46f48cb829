SELECT scorecard, state, count(*) AS loans, sum(label)::BIGINT AS defaults,
       avg(label) AS default_rate, avg(pd) AS mean_pd, roc_auc
FROM {{rated}}
LEFT JOIN (SELECT scorecard, state, avg(win) AS roc_auc FROM {{rated_pairs}}
           WHERE same_state GROUP BY ALL) USING (scorecard, state)
WHERE state IS NOT NULL
GROUP BY scorecard, state, roc_auc
