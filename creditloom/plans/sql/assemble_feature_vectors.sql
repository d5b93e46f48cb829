SELECT loan_id, "default",
       numbers || [list_contains(indicators, name)::DOUBLE FOR name IN coalesce(names, [])]
         AS features
FROM (SELECT loan_id, "default", indicators,
             list_value(*COLUMNS(* EXCLUDE (loan_id, "default", indicators))) AS numbers
      FROM {{build_feature_table}}),
     (SELECT list(indicator ORDER BY place) AS names FROM {{indicator_order}})
WHERE list_count(numbers) = 22
