WITH accepted_lines AS (
  SELECT line_id, count(*) FILTER (kind = 'missing') AS gaps,
         max(content) FILTER (column_name = 'loan_status') AS loan_status,
         CAST(max(content) FILTER (column_name = 'loan_amount') AS BIGINT) AS amount
  FROM {{csv_fields}} WHERE NOT unfit GROUP BY line_id HAVING count(*) = 36)
SELECT file_name, max(landed_at) AS landed_at, count(*) AS lines,
       count(*) - count(reason) - count(gaps) AS skipped, count(reason) AS rejected,
       count(gaps) AS accepted, count(label) AS resolved,
       CAST(coalesce(sum(gaps), 0) AS BIGINT) AS null_cells,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_amount
FROM loan_csv_lines
LEFT JOIN accepted_lines USING (line_id)
LEFT JOIN (SELECT line_id, reason FROM {{rejected_csv_lines}}) USING (line_id)
LEFT JOIN {{status_labels}} USING (loan_status)
GROUP BY file_name
