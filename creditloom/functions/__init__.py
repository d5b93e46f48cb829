"""Column expressions and column-name helpers. None of them trigger a Spark job."""
