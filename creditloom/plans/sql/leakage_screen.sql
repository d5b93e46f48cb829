WITH ranked AS (
  SELECT column_name, label,
         (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
  FROM {{loan_cells}}
  WHERE label IS NOT NULL AND number IS NOT NULL
  WINDOW rising AS (PARTITION BY column_name ORDER BY number, whole))
SELECT column_name, count(label) AS value_count,
       (avg(mean_rank) FILTER (label = 1) - avg(mean_rank) FILTER (label = 0)) / count(*) + 0.5
         AS auc,
       greatest(auc, 1 - auc) AS strength, leaks AS declared_leakage
FROM {{loan_columns}} LEFT JOIN ranked USING (column_name)
WHERE dtype <> 'string'
GROUP BY column_name, leaks
