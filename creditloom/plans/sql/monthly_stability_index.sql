WITH cells AS MATERIALIZED (
  SELECT *, {'number': number, 'whole': whole} AS exact FROM {{compared_cells}}
  WHERE column_name <> 'emp_title' AND (baseline OR month IS NOT NULL)),
cuts AS (
  SELECT column_name,
         list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS edges
  FROM (SELECT column_name, list(exact ORDER BY exact) AS sorted FROM cells
        WHERE baseline AND number IS NOT NULL GROUP BY column_name)),
shares AS MATERIALIZED (
  SELECT month, column_name,
         CASE WHEN cell IS NULL THEN 'missing' WHEN dtype = 'string' THEN '=' || cell
              ELSE len([edge FOR edge IN coalesce(edges, []) IF edge < exact])::VARCHAR END AS bin,
         sum(count(*)) OVER (PARTITION BY month, column_name) AS size, count(*) / size AS share
  FROM cells LEFT JOIN cuts USING (column_name)
  GROUP BY month, column_name, bin),
terms AS (
  SELECT month, column_name, months.size, greatest(expected.share, 0.0001) AS b,
         greatest(actual.share, 0.0001) AS c
  FROM (SELECT DISTINCT month, column_name, size FROM shares WHERE month IS NOT NULL) AS months
  JOIN (SELECT DISTINCT column_name, bin FROM shares) USING (column_name)
  LEFT JOIN shares AS actual USING (month, column_name, bin)
  LEFT JOIN (SELECT * EXCLUDE (month) FROM shares WHERE month IS NULL) AS expected
    USING (column_name, bin))
SELECT month, column_name, size::BIGINT AS applications,
       CASE WHEN EXISTS (FROM cells WHERE baseline) THEN sum((c - b) * ln(c / b)) END AS psi
FROM terms
GROUP BY month, column_name, size
