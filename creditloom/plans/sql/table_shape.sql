SELECT (SELECT count(*) FROM loans) AS row_count, count(*) AS column_count,
       list(column_name) AS column_names
FROM {{loan_columns}}
