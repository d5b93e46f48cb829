SELECT column_name, cell AS level, count(*) AS loans, sum(label)::BIGINT AS defaults,
       avg(label) AS default_rate,
       avg(label) / nullif((SELECT avg("default") FROM {{cohort}}), 0) AS lift
FROM {{loan_cells}}
WHERE label IS NOT NULL AND cell IS NOT NULL AND dtype = 'string'
  AND column_name NOT IN ('emp_title', 'loan_status')
GROUP BY column_name, cell
