-- The chain is stepped 12 times, and squared 20 times (a million months) for its limit.
WITH RECURSIVE kept AS MATERIALIZED (
  SELECT grade, from_status, to_status,
         sum(count(*)) OVER (PARTITION BY grade, from_status) AS moves, count(*) / moves AS chance
  FROM {{moves}}
  WHERE grade IN ('A', 'B', 'C', 'D', 'E', 'F', 'G') AND to_status <> 'Unknown'
    AND from_status NOT IN ('Unknown', 'Charged Off', 'Fully Paid')
  GROUP BY grade, from_status, to_status),
chain AS MATERIALIZED (
  SELECT grade, from_status, to_status, chance FROM kept
  UNION SELECT grade, 'Charged Off', 'Charged Off', 1 FROM kept),
stepped AS (
  SELECT 1 AS steps, * FROM chain
  UNION ALL
  SELECT steps + 1, a.grade, a.from_status, b.to_status, sum(a.chance * b.chance)
  FROM stepped AS a JOIN chain AS b ON a.grade = b.grade AND a.to_status = b.from_status
  WHERE steps < 12 GROUP BY ALL),
squared AS (
  SELECT 0 AS times, * FROM chain
  UNION ALL
  SELECT a.times + 1, a.grade, a.from_status, b.to_status, sum(a.chance * b.chance)
  FROM squared AS a JOIN squared AS b ON a.grade = b.grade AND a.to_status = b.from_status
  WHERE a.times < 20 GROUP BY ALL)
SELECT grade, from_status AS loan_status, moves::BIGINT AS moves,
       coalesce(soon.chance, 0) AS within_12_months, coalesce(ever.chance, 0) AS eventually
FROM (SELECT DISTINCT grade, from_status, moves FROM kept)
LEFT JOIN (SELECT * FROM stepped WHERE steps = 12 AND to_status = 'Charged Off') AS soon
  USING (grade, from_status)
LEFT JOIN (SELECT * FROM squared WHERE times = 20 AND to_status = 'Charged Off') AS ever
  USING (grade, from_status)
