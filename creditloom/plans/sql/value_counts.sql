SELECT column_name, cell AS value, count(*) AS loans,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) AS position
FROM {{loan_cells}}
WHERE dtype = 'string' AND cell IS NOT NULL
GROUP BY column_name, cell
