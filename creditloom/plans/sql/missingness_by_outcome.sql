SELECT column_name, count(loan_id) - count(cell) AS missing_count,
       100 * avg((cell IS NULL)::INT) FILTER (label = 0) AS pct_missing_paid,
       100 * avg((cell IS NULL)::INT) FILTER (label = 1) AS pct_missing_default,
       avg(label) FILTER (cell IS NULL) AS default_rate_missing,
       avg(label) FILTER (cell IS NOT NULL) AS default_rate_present
FROM {{loan_columns}}
LEFT JOIN (SELECT * FROM {{loan_cells}} WHERE label IS NOT NULL) USING (column_name)
WHERE column_name <> 'loan_status'
GROUP BY column_name
