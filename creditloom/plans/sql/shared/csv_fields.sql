-- One row per field of the well-formed lines: its text, null if missing, and its kind.
WITH unquoted AS (
  SELECT line_id, file_name, place, column_name, dtype,
         CASE WHEN fields[place] LIKE '"%' THEN replace(fields[place][2:-2], '""', '"')
              ELSE fields[place] END AS content
  FROM {{csv_lines}}, (SELECT *, row_number() OVER () AS place FROM {{loan_columns}})
  WHERE len(fields) = 36),
kinds AS (
  SELECT *,
         CASE WHEN content IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL',
                               'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND',
                               '1.#QNAN', '-1.#QNAN') THEN 'missing'
              WHEN regexp_full_match(content, '[+-]?[0-9]+')
                   AND TRY_CAST(content AS BIGINT) IS NOT NULL THEN 'integer'
              WHEN regexp_full_match(content, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(content AS DOUBLE)) THEN 'decimal'
              ELSE 'other' END AS kind
  FROM unquoted)
SELECT * REPLACE (CASE WHEN kind <> 'missing' THEN content END AS content),
       (dtype <> 'string' AND kind = 'other') OR (dtype = 'bigint' AND kind = 'decimal') AS unfit
FROM kinds
