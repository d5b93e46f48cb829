SELECT grade, count(*) AS loans, count(*) FILTER (worst = 1) AS defaults,
       count(*) FILTER (worst = 0) AS paid_off, defaults / count(*) AS default_rate
FROM {{open_book}} LEFT JOIN {{outcomes_of_2024}} USING (loan_id)
WHERE grade IS NOT NULL
GROUP BY grade
