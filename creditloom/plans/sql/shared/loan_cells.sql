-- One row per cell of the book, as text and, in numeric columns, as a number.
SELECT loan_id, status, label, column_name, dtype, leaks, cell,
       CASE WHEN dtype <> 'string' THEN CAST(cell AS DOUBLE) END AS number,
       CASE WHEN dtype = 'bigint' THEN CAST(cell AS BIGINT) ELSE 0 END AS whole
FROM (SELECT loan_id, loan_status AS status, CAST(COLUMNS(* EXCLUDE (loan_id)) AS VARCHAR)
      FROM {{clean_loans}})
     UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (loan_id, status))))
JOIN {{loan_columns}} USING (column_name)
LEFT JOIN {{status_labels}} ON loan_status = status
