SELECT line_id, file_name,
       record['emp_title'] AS emp_title,
       record['emp_length']::DOUBLE AS emp_length,
       record['state'] AS state,
       record['homeownership'] AS homeownership,
       record['annual_income']::DOUBLE AS annual_income,
       record['verified_income'] AS verified_income,
       record['debt_to_income']::DOUBLE AS debt_to_income,
       record['annual_income_joint']::DOUBLE AS annual_income_joint,
       record['verification_income_joint'] AS verification_income_joint,
       record['debt_to_income_joint']::DOUBLE AS debt_to_income_joint,
       record['delinq_2y']::BIGINT AS delinq_2y,
       record['months_since_last_delinq']::DOUBLE AS months_since_last_delinq,
       record['inquiries_last_12m']::BIGINT AS inquiries_last_12m,
       record['total_credit_limit']::BIGINT AS total_credit_limit,
       record['total_credit_utilized']::BIGINT AS total_credit_utilized,
       record['months_since_90d_late']::DOUBLE AS months_since_90d_late,
       record['months_since_last_credit_inquiry']::DOUBLE AS months_since_last_credit_inquiry,
       record['num_accounts_120d_past_due']::DOUBLE AS num_accounts_120d_past_due,
       record['num_accounts_30d_past_due']::BIGINT AS num_accounts_30d_past_due,
       record['loan_purpose'] AS loan_purpose,
       record['application_type'] AS application_type,
       record['loan_amount']::BIGINT AS loan_amount,
       record['term']::BIGINT AS term,
       record['interest_rate']::DOUBLE AS interest_rate,
       record['installment']::DOUBLE AS installment,
       record['grade'] AS grade,
       record['sub_grade'] AS sub_grade,
       record['issue_month'] AS issue_month,
       record['loan_status'] AS loan_status,
       record['initial_listing_status'] AS initial_listing_status,
       record['disbursement_method'] AS disbursement_method,
       record['balance']::DOUBLE AS balance,
       record['paid_total']::DOUBLE AS paid_total,
       record['paid_principal']::DOUBLE AS paid_principal,
       record['paid_interest']::DOUBLE AS paid_interest,
       record['paid_late_fees']::DOUBLE AS paid_late_fees
FROM (SELECT line_id, file_name, map(list(column_name), list(content)) AS record
      FROM {{csv_fields}} WHERE NOT unfit GROUP BY ALL HAVING count(*) = 36)
