SELECT column_name, count(loan_id) - count(cell) AS missing_count,
       100 * missing_count / nullif(count(loan_id), 0) AS percent_missing, dtype,
       row_number() OVER (ORDER BY missing_count DESC, column_name) AS position
FROM {{loan_columns}}
LEFT JOIN (SELECT * FROM {{loan_cells}} WHERE label IS NOT NULL) USING (column_name, dtype)
GROUP BY column_name, dtype
