WITH raw AS (SELECT application_id AS id, *, 0 AS "default" FROM {{applications}})
SELECT id AS application_id, * EXCLUDE (id, "default"),
       list_count(list_value(*COLUMNS(* EXCLUDE (id, "default", indicators)))) = 22 AS complete
FROM {{encoded}}
