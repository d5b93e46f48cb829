-- The reports that no correction replaced, with their label and UTC time, and NaN as null.
SELECT loan_id, effective_at, make_timestamp(epoch_us(effective_at)) AS utc, loan_status, label,
       if(isnan(balance), NULL, balance) AS balance,
       if(isnan(paid_principal), NULL, paid_principal) AS paid_principal
FROM loan_updates LEFT JOIN {{status_labels}} USING (loan_status)
QUALIFY row_number() OVER (PARTITION BY loan_id, effective_at ORDER BY update_id DESC) = 1
