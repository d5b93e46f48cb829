WITH cells AS MATERIALIZED {{compared_cells}},
figures AS (
  SELECT column_name, 'null_rate' AS measure, '' AS level,
         avg((cell IS NULL)::INT) FILTER (baseline) AS baseline_value,
         avg((cell IS NULL)::INT) FILTER (NOT baseline) AS current_value
  FROM {{compared_columns}} LEFT JOIN cells USING (column_name) GROUP BY column_name
  UNION ALL
  SELECT column_name, 'mean', '', avg(number) FILTER (baseline), avg(number) FILTER (NOT baseline)
  FROM {{compared_columns}} LEFT JOIN cells USING (column_name, dtype)
  WHERE dtype <> 'string' GROUP BY column_name
  UNION ALL
  SELECT column_name, 'share', cell,
         count(*) FILTER (baseline) / nullif((SELECT count(*) FROM {{cohort}}), 0),
         count(*) FILTER (NOT baseline) / nullif((SELECT count(*) FROM {{applications}}), 0)
  FROM cells WHERE dtype = 'string' AND column_name <> 'emp_title' AND cell IS NOT NULL
  GROUP BY column_name, cell)
SELECT *, current_value - baseline_value AS difference FROM figures
