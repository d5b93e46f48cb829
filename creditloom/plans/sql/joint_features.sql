SELECT * REPLACE (
  coalesce(nullif(annual_income_joint, 'NaN'), 0) AS annual_income_joint,
  coalesce(verification_income_joint, '0') AS verification_income_joint,
  coalesce(nullif(debt_to_income_joint, 'NaN'), 0) AS debt_to_income_joint)
FROM {{joint_flagged}}
