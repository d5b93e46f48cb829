WITH raw AS (SELECT loan_id AS id, * FROM {{cohort}})
SELECT column_name, level, count(*) AS loans,
       row_number() OVER (PARTITION BY column_name
                          ORDER BY column_name <> 'verification_income_joint' OR level <> '0',
                                   level) - 1 AS position,
       CASE WHEN position > 0 THEN column_name || '_' || level END AS indicator,
       NULL::DOUBLE AS median
FROM {{category_cells}}
GROUP BY column_name, level
UNION ALL
SELECT 'emp_length', '', count(emp_length), NULL, NULL, median(emp_length) FROM raw
UNION ALL
SELECT 'debt_to_income', '', count(debt_to_income), NULL, NULL, median(debt_to_income) FROM raw
