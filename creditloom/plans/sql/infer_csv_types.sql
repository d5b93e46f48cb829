SELECT file_name, column_name,
       count(*) FILTER (kind = 'missing') AS missing,
       count(*) FILTER (kind = 'integer') AS integers,
       count(*) FILTER (kind = 'decimal') AS decimals,
       count(*) FILTER (kind = 'other') AS "others",
       CASE WHEN "others" > 0 THEN 'string' WHEN decimals + missing > 0 THEN 'double'
            ELSE 'bigint' END AS inferred_type
FROM {{csv_fields}}
GROUP BY file_name, column_name
