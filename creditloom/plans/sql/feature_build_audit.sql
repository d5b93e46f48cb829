WITH gaps AS (
  SELECT count(*) AS raw_gaps, count(*) FILTER (NOT leaks) AS kept_gaps,
         count(label) FILTER (NOT leaks) AS cohort_gaps,
         count(label) FILTER (suffix(column_name, '_joint')) AS joint_gaps,
         count(label) FILTER (prefix(column_name, 'months_since')) AS recency_gaps
  FROM {{loan_cells}} WHERE cell IS NULL),
figures AS (
  SELECT *
  FROM gaps, {{total_nulls}}, (SELECT count(*) AS book FROM loans),
       (SELECT count(*) AS added FROM {{indicator_order}}),
       (SELECT count(*) AS kept, count(*) FILTER ("default" = 1) AS bad,
               count(*) FILTER (application_type = 'joint') AS joint,
               count(months_since_last_delinq) AS delinquent, count(months_since_90d_late) AS late
        FROM {{cohort}}))
SELECT step, if(step < 3, book, kept) AS row_count,
       [36, 31, 32, 31, 32, 34, 23 + added][step + 1] AS column_count,
       [raw_gaps, kept_gaps, kept_gaps, cohort_gaps, cohort_gaps - joint_gaps,
        cohort_gaps - joint_gaps - recency_gaps, null_cells][step + 1] AS null_cells,
       [13, 13, 13, 12, 12, 12, 0][step + 1]::BIGINT AS text_columns,
       if(step = 0, 5, 0)::BIGINT AS leakage_columns, step < 3 AS has_status,
       if(step >= 2, bad, NULL) AS defaults, if(step >= 4, joint, NULL) AS joint_apps,
       if(step >= 5, delinquent, NULL) AS delinquents, if(step >= 5, late, NULL) AS late_90d
FROM range(7) AS steps(step), figures
