SELECT month, from_status, to_status, count(*) AS loans,
       count(*) / sum(count(*)) OVER (PARTITION BY month, from_status) AS roll_rate
FROM {{moves}}
GROUP BY month, from_status, to_status
