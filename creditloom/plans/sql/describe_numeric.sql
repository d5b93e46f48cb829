SELECT column_name, count(number) AS value_count, avg(number) AS mean, stddev_samp(number) AS std,
       min(number) AS min_value, quantile_cont(number, 0.25) AS p25,
       quantile_cont(number, 0.5) AS p50, quantile_cont(number, 0.75) AS p75,
       max(number) AS max_value
FROM {{loan_columns}}
LEFT JOIN (SELECT * FROM {{loan_cells}} WHERE label IS NOT NULL) USING (column_name, dtype)
WHERE dtype <> 'string'
GROUP BY column_name
