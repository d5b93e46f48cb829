WITH shared AS (
  SELECT a.scorecard AS scorecard_a, b.scorecard AS scorecard_b, a.label, a.pd AS pd_a,
         b.pd AS pd_b, (rank() OVER by_a + count(*) OVER by_a) / 2 AS rank_a,
         (rank() OVER by_b + count(*) OVER by_b) / 2 AS rank_b
  FROM {{rated}} AS a JOIN {{rated}} AS b ON a.loan_id = b.loan_id AND a.scorecard < b.scorecard
  WINDOW by_a AS (PARTITION BY a.scorecard, b.scorecard ORDER BY a.pd),
         by_b AS (PARTITION BY a.scorecard, b.scorecard ORDER BY b.pd))
SELECT scorecard_a, scorecard_b, count(*) AS loans, sum(label)::BIGINT AS defaults,
       (avg(rank_a) FILTER (label = 1) - avg(rank_a) FILTER (label = 0)) / count(*) + 0.5 AS auc_a,
       (avg(rank_b) FILTER (label = 1) - avg(rank_b) FILTER (label = 0)) / count(*) + 0.5 AS auc_b,
       CASE WHEN min(pd_a) < max(pd_a) AND min(pd_b) < max(pd_b) THEN corr(rank_a, rank_b) END
         AS rank_correlation,
       count(*) FILTER (pd_a > 0.5 AND pd_b <= 0.5) AS only_a_flags,
       count(*) FILTER (pd_b > 0.5 AND pd_a <= 0.5) AS only_b_flags
FROM shared
GROUP BY scorecard_a, scorecard_b
