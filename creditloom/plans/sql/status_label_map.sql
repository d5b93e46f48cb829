SELECT loan_status, coalesce(label, 0) AS "default", label IS NOT NULL AS resolved,
       count(*) AS loans, count(*) / sum(count(*)) OVER () AS share
FROM loans LEFT JOIN {{status_labels}} USING (loan_status)
GROUP BY loan_status, label
