-- The cells of the cohort and of the applications, in the columns that both have.
SELECT TRUE AS baseline, NULL AS month, column_name, dtype, cell, number, whole
FROM {{loan_cells}} SEMI JOIN {{compared_columns}} USING (column_name)
WHERE label IS NOT NULL
UNION ALL
SELECT FALSE, month, column_name, dtype, cell,
       CASE WHEN dtype <> 'string' THEN CAST(cell AS DOUBLE) END,
       CASE WHEN dtype = 'bigint' THEN CAST(cell AS BIGINT) ELSE 0 END
FROM (SELECT CAST(date_trunc('month', make_timestamp(epoch_us(submitted_at))) AS DATE) AS month,
             CAST(COLUMNS(* EXCLUDE (application_id, submitted_at, received_at)) AS VARCHAR)
      FROM {{applications}})
     UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (month))))
JOIN {{compared_columns}} USING (column_name)
