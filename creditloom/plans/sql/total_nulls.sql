SELECT max(total_nulls) AS null_cells FROM {{training_gate}}
