WITH ingested AS MATERIALIZED (
  SELECT line_id AS loan_id, * EXCLUDE (line_id, file_name) FROM {{ingest_loan_csv}})
SELECT * FROM (
  WITH loans AS (SELECT * FROM ingested)
  SELECT 'null_profile' AS report, *
  FROM (SELECT column_name AS item, COLUMNS(* EXCLUDE (column_name, dtype))::DOUBLE
        FROM {{null_profile}})
       UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (item))))
  UNION ALL
  SELECT 'joint_null_audit', *
  FROM (SELECT column_name AS item, COLUMNS(* EXCLUDE (column_name))::DOUBLE
        FROM {{joint_null_audit}})
       UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (item))))
  UNION ALL
  SELECT 'describe_numeric', *
  FROM (SELECT column_name AS item, COLUMNS(* EXCLUDE (column_name))::DOUBLE
        FROM {{describe_numeric}})
       UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (item))))
  UNION ALL
  SELECT 'value_counts', *
  FROM (SELECT value AS item, COLUMNS(* EXCLUDE (column_name, value))::DOUBLE
        FROM {{value_counts}} WHERE column_name = 'loan_status')
       UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (item))))
  UNION ALL
  SELECT 'cohort_signals', *
  FROM (SELECT loan_status AS item, COLUMNS(* EXCLUDE (loan_status))::DOUBLE
        FROM {{cohort_signals}})
       UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (item)))))
