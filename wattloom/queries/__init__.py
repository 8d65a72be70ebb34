"""Predefined queries. Each takes a SparkSession and a directory of Parquet feeds, and returns a DataFrame.

They use the default settings. Queries that save tables write to a new directory under ``spark.checkpoint.dir``. To
customize the settings or output directory, call the underlying plan or job directly. The ``sql`` directory contains
equivalent plain SQL for the queries with exact results.
"""
