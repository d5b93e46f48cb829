-- The category levels of the rows of "raw", with the missing joint verification filled.
SELECT id, column_name, level
FROM (SELECT id, homeownership, verified_income, loan_purpose, application_type,
             coalesce(verification_income_joint, '0') AS verification_income_joint,
             initial_listing_status, disbursement_method FROM raw)
     UNPIVOT (level FOR column_name IN (COLUMNS(* EXCLUDE (id))))
