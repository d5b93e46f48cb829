-- The book's columns other than the key, with their types.
SELECT column_name, replace(lower(column_type), 'varchar', 'string') AS dtype,
       column_name = 'balance' OR column_name LIKE 'paid%' AS leaks
FROM (DESCRIBE SELECT * EXCLUDE (loan_id) FROM loans)
