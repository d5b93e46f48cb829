SELECT state, row_number() OVER (PARTITION BY state ORDER BY loss DESC, loan_id) AS position,
       loan_id, loss AS expected_loss,
       loss / nullif(sum(loss) OVER (PARTITION BY state), 0) AS state_share
FROM {{priced}}
WHERE loss IS NOT NULL AND state IS NOT NULL
QUALIFY position <= 10
