SELECT * FROM {{cohort_loans}} WHERE NOT isnan(annual_income_joint)
