"""Loading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Reading is lazy; later ``select``/``where`` calls are pruned and pushed
    into the Parquet scan by Catalyst.  With ``schema`` (DDL) the table has just these columns, NULL where a file lacks one.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
