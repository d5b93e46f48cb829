WITH exits AS (
  SELECT loan_id, date_diff('month', DATE '2024-01-01', min(utc)) AS exit,
         arg_min(label, utc) AS label
  FROM {{counted}}
  WHERE label IS NOT NULL AND utc >= '2024-01-01' AND utc < '2025-04-01'
  GROUP BY loan_id),
aged AS (
  SELECT loan_id, grade,
         date_diff('month', try_strptime(issue_month, '%b-%Y'), DATE '2024-01-01') AS first_age
  FROM {{open_book}}
  WHERE regexp_full_match(grade, '[A-G]') AND regexp_full_match(issue_month, '[A-Z][a-z]{2}-[0-9]{4}')),
by_age AS (
  SELECT grade, first_age + step AS age, count(*) AS at_risk,
         count(*) FILTER (step = exit AND label = 1) AS defaults,
         count(*) FILTER (step = exit AND label = 0) AS payoffs
  FROM aged LEFT JOIN exits USING (loan_id)
  JOIN range(15) AS steps(step) ON step <= coalesce(exit, 14)
  WHERE first_age > 0
  GROUP BY ALL),
surviving AS (
  SELECT *, product(1 - (defaults + payoffs) / at_risk) OVER ages AS survival,
         product(1 - (defaults + payoffs) / at_risk)
           OVER (ages ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM by_age WINDOW ages AS (PARTITION BY grade ORDER BY age))
SELECT * EXCLUDE (before),
       sum(defaults / at_risk * coalesce(before, 1)) OVER (PARTITION BY grade ORDER BY age)
         AS cumulative_pd
FROM surviving
