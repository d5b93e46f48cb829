-- The columns that loans and applications share.
SELECT * FROM {{loan_columns}} SEMI JOIN (DESCRIBE loan_applications) USING (column_name)
