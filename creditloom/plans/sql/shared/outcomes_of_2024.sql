-- What each loan's reports of 2024 say.
SELECT loan_id, max(label) AS worst,
       first(paid_principal ORDER BY effective_at) FILTER (loan_status = 'Charged Off') AS recovered
FROM {{counted}}
WHERE year(utc) = 2024
GROUP BY loan_id
