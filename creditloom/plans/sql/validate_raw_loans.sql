SELECT rule, count(*) FILTER (broken) AS violations, avg(broken::INT) AS share,
       violations = 0 AS passed
FROM unnest(['unknown_status', 'unknown_application_type', 'unknown_grade', 'joint_missing',
             'joint_stray', 'unfilled_null', 'sentinel_clash', 'repeated_loan']) AS rules(rule)
LEFT JOIN {{rule_checks}} USING (rule)
GROUP BY rule
