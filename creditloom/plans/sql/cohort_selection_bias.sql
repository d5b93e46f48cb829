WITH sides AS (
  SELECT column_name, CASE WHEN label IS NOT NULL THEN number END AS closed,
         CASE WHEN status IN ('Current', 'In Grace Period') THEN number END AS running
  FROM {{loan_cells}})
SELECT column_name, count(closed) AS resolved_count, count(running) AS open_count,
       avg(closed) AS resolved_mean, avg(running) AS open_mean,
       (open_mean - resolved_mean) / nullif(sqrt((var_samp(closed) + var_samp(running)) / 2), 0)
         AS standardized_difference
FROM {{loan_columns}} LEFT JOIN sides USING (column_name)
WHERE dtype <> 'string' AND NOT leaks
GROUP BY column_name
