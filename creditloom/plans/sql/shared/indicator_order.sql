-- The indicators, numbered in the order of their columns.
SELECT indicator, row_number() OVER (ORDER BY list_position(
         ['homeownership', 'verified_income', 'loan_purpose', 'application_type',
          'verification_income_joint', 'initial_listing_status', 'disbursement_method'],
         column_name), position) AS place
FROM {{fit_feature_encoder}}
WHERE indicator IS NOT NULL
