-- The lines that are neither empty nor a header, with their raw fields; null if quoting is broken.
SELECT line_id, file_name, line_text,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
            THEN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) END AS fields
FROM loan_csv_lines
WHERE line_text NOT IN ('', (SELECT string_agg(column_name, ',') FROM {{loan_columns}}))
