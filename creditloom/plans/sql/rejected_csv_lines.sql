SELECT line_id, file_name,
       CASE WHEN fields IS NULL THEN 'bad_quoting' WHEN len(fields) <> 36 THEN 'field_count'
            WHEN column_name IS NOT NULL THEN 'bad_number' END AS reason,
       len(fields) AS field_count, column_name, line_text
FROM {{csv_lines}}
LEFT JOIN (SELECT line_id, arg_min(column_name, place) AS column_name
           FROM {{csv_fields}} WHERE unfit GROUP BY line_id) USING (line_id)
WHERE reason IS NOT NULL
