SELECT ['state_grade', 'state', 'grade', 'total'][grouping(state, grade) + 1] AS level,
       state, grade, count(*) AS loans, sum(ead) AS ead, count(loss) AS priced_loans,
       coalesce(sum(ead) FILTER (loss IS NOT NULL), 0) AS priced_ead,
       coalesce(sum(loss), 0) AS expected_loss, expected_loss / nullif(priced_ead, 0) AS loss_rate
FROM {{priced}}
GROUP BY CUBE (state, grade)
HAVING count(*) > 0
