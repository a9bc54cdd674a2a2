"""Predefined queries over a data directory that stores the lender's tables as `<name>.parquet`.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write output also accept
an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
