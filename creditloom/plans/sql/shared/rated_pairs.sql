-- Every (default, non-default) pair under a scorecard; a tie is half a win for the default.
SELECT scorecard, bad.loan_id AS bad_id, good.loan_id AS good_id, bad.state,
       bad.state = good.state AS same_state, (sign(bad.pd - good.pd) + 1) / 2 AS win
FROM {{rated}} AS bad JOIN {{rated}} AS good USING (scorecard)
WHERE bad.label = 1 AND good.label = 0
