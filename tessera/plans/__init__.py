"""Named jobs over the project's tables.

Each job is a function ``(spark, data_dir, **params) -> DataFrame`` that reads
``<data_dir>/<table>.parquet`` and returns the lazy result.  Where a job has a
checkable SQL meaning, the module holds it as a top-level ``*_SQL`` constant
written for DuckDB over views named like the tables.
"""
