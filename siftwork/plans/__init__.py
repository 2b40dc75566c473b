"""Jobs and queries for each dataset.

A query is a function of ``(spark, data_dir)`` that reads the Parquet tables in ``data_dir`` and returns a
DataFrame. A job takes DataFrames and an output directory. Queries that run a job pass it a new subdirectory
of ``spark.checkpoint.dir``.
"""
