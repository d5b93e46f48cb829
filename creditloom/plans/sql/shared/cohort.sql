-- The resolved loans with their label.
SELECT book.*, label AS "default"
FROM {{clean_loans}} AS book JOIN {{status_labels}} USING (loan_status)
WHERE label IS NOT NULL
