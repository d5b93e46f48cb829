SELECT * REPLACE (
  coalesce(nullif(months_since_last_delinq, 'NaN'), 999) AS months_since_last_delinq,
  coalesce(nullif(months_since_90d_late, 'NaN'), 999) AS months_since_90d_late,
  coalesce(nullif(months_since_last_credit_inquiry, 'NaN'), 999)
    AS months_since_last_credit_inquiry)
FROM {{events_flagged}}
