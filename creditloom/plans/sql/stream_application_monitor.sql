SELECT make_timestamp(epoch_us(submitted_at))::DATE AS day, count(*) AS applications,
       count(*) FILTER (epoch_us(received_at) - epoch_us(submitted_at) > 86400000000)
         AS late_applications,
       coalesce(sum(loan_amount), 0)::BIGINT AS requested_amount,
       count(*) FILTER (application_type = 'joint') / count(*) AS joint_share,
       avg(annual_income) AS mean_income, avg(debt_to_income) AS mean_debt_to_income,
       avg((emp_length IS NULL)::INT) AS emp_length_null_rate
FROM {{applications}}
WHERE submitted_at IS NOT NULL
GROUP BY day
