WITH variables AS (
  SELECT column_name FROM {{loan_columns}} WHERE dtype <> 'string' UNION ALL SELECT 'default'),
numbers AS MATERIALIZED (
  SELECT loan_id, column_name, number FROM {{loan_cells}}
  WHERE label IS NOT NULL AND number IS NOT NULL
  UNION ALL SELECT loan_id, 'default', "default" FROM {{cohort}}),
measured AS (
  SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS pair_count,
         CASE WHEN min(a.number) < max(a.number) AND min(b.number) < max(b.number)
              THEN corr(a.number, b.number) END AS correlation
  FROM numbers AS a JOIN numbers AS b ON a.loan_id = b.loan_id AND a.column_name < b.column_name
  GROUP BY ALL)
SELECT column_a, column_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM variables AS a(column_a) JOIN variables AS b(column_b) ON column_a < column_b
LEFT JOIN measured USING (column_a, column_b)
