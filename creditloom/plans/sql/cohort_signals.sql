SELECT loan_status, count(*) AS record_count,
       count(*) FILTER (application_type = 'joint') AS joint_app_count,
       round_even(avg(num_accounts_30d_past_due::DOUBLE) * 1000, 0) / 1000 AS avg_30d_past_due,
       round_even(avg(num_accounts_120d_past_due) * 1000, 0) / 1000 AS avg_120d_past_due,
       round_even(avg(months_since_last_delinq) * 1000, 0) / 1000 AS avg_months_deliq,
       round_even(count(months_since_last_delinq) / count(*) * 100 * 100, 0) / 100 AS pct_ever_deliq
FROM {{cohort}}
GROUP BY loan_status
