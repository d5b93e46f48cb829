SELECT column_name, null_count AS missing_count FROM {{training_gate}} WHERE null_count > 0
