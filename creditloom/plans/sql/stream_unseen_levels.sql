SELECT column_name, level, count(*) AS applications, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM {{applications}}
     UNPIVOT (level FOR column_name IN (homeownership, verified_income, loan_purpose,
       application_type, verification_income_joint, initial_listing_status, disbursement_method))
ANTI JOIN (SELECT column_name, cell AS level FROM {{loan_cells}} WHERE label IS NOT NULL)
  USING (column_name, level)
GROUP BY column_name, level
