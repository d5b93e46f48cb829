WITH features AS MATERIALIZED (SELECT * EXCLUDE (loan_id, indicators) FROM {{build_feature_table}}),
report AS (
  SELECT column_name, position, dtype, null_count
  FROM (SELECT column_name, row_number() OVER () AS position, lower(column_type) AS dtype
        FROM (DESCRIBE SELECT * FROM features))
  JOIN (SELECT count(*) - count(COLUMNS(*)) FROM features)
       UNPIVOT (null_count FOR column_name IN (COLUMNS(*))) USING (column_name)
  UNION ALL
  SELECT indicator, 23 + place, 'boolean', 0 FROM {{indicator_order}})
SELECT *, (sum(null_count) OVER ())::BIGINT AS total_nulls, total_nulls = 0 AS accepted FROM report
