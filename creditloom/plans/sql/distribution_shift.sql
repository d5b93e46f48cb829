WITH gaps AS (
  SELECT column_name, baseline, number,
         abs(sum(baseline::INT) OVER rising * sum(1 - baseline::INT) OVER every
             - sum(1 - baseline::INT) OVER rising * sum(baseline::INT) OVER every) AS gap
  FROM {{compared_cells}}
  WHERE number IS NOT NULL
  WINDOW every AS (PARTITION BY column_name),
         rising AS (PARTITION BY column_name ORDER BY number, whole))
SELECT column_name, count(*) FILTER (baseline) AS baseline_count,
       count(*) FILTER (NOT baseline) AS current_count,
       max(gap) / nullif(baseline_count * current_count, 0) AS ks,
       CASE WHEN ks IS NOT NULL THEN first(number ORDER BY gap DESC, number) END AS at_value
FROM {{compared_columns}} LEFT JOIN gaps USING (column_name)
WHERE dtype <> 'string'
GROUP BY column_name
