SELECT loan_id,
       CASE WHEN old_default IS NULL THEN 'insert' WHEN new_default IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       old_default, new_default
FROM (SELECT loan_id, label AS old_default
      FROM loans LEFT JOIN {{status_labels}} USING (loan_status))
JOIN (SELECT loan_id, label AS new_default
      FROM {{merge_loan_updates}} LEFT JOIN {{status_labels}} USING (loan_status)) USING (loan_id)
WHERE old_default IS DISTINCT FROM new_default
