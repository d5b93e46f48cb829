SELECT loan_id, count(*) OVER loan AS updates, loan_status, effective_at, label AS "default",
       min(effective_at) FILTER (label = 1) OVER loan AS first_default_at
FROM {{counted}}
WINDOW loan AS (PARTITION BY loan_id)
QUALIFY effective_at = max(effective_at) OVER loan
