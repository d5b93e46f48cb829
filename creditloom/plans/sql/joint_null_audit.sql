SELECT column_name,
       count(*) FILTER (cell IS NULL AND application_type = 'joint') AS missing_when_joint,
       count(cell) FILTER (application_type = 'individual') AS present_when_individual
FROM {{loan_columns}} LEFT JOIN {{loan_cells}} USING (column_name) LEFT JOIN loans USING (loan_id)
WHERE suffix(column_name, '_joint')
GROUP BY column_name
