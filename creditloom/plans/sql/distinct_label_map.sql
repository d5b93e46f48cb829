SELECT loan_status, "default" FROM {{status_label_map}} ORDER BY "default", loan_status NULLS LAST
