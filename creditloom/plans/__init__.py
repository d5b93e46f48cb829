"""Named queries over a data folder containing the lender's tables as ``<name>.parquet``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also accept
an ``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
