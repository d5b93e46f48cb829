SELECT scorecard, decile, count(*) AS loans, sum(label)::BIGINT AS defaults, min(pd) AS min_pd,
       max(pd) AS max_pd, avg(label) AS default_rate, avg(label) / nullif(overall, 0) AS lift,
       sum(sum(label)) OVER (PARTITION BY scorecard ORDER BY decile)
         / nullif(sum(sum(label)) OVER (PARTITION BY scorecard), 0) AS captured_share
FROM (SELECT *, avg(label) OVER card AS overall,
             10 * (row_number() OVER (card ORDER BY pd DESC, loan_id) - 1) // count(*) OVER card + 1
               AS decile
      FROM {{rated}} WINDOW card AS (PARTITION BY scorecard))
GROUP BY scorecard, decile, overall
