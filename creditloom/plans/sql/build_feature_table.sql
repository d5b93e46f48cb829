WITH raw AS (SELECT loan_id AS id, * FROM {{cohort}})
SELECT id AS loan_id, * EXCLUDE (id) FROM {{encoded}}
