SELECT state, count(*) AS loans, sum(ead) AS ead, sum(loss) AS expected_loss,
       max(estimated_at) AS last_estimated_at
FROM {{priced}}
WHERE loss IS NOT NULL AND state IS NOT NULL
GROUP BY state
