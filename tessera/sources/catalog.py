"""Catalog tables: create if absent, load delimited files, insert, describe, statistics.

Tables are data-source tables (``USING csv``) whose files live in a folder the
caller chooses, so the same code works with or without a Hive metastore.  The
CSV options are stored with the table: a table declared with ``header`` true
skips one header line per file on read and writes one on insert.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# How a table's files spell NULL: a code point that never stands for a character, so no text can equal it.
NULL_TEXT = "\ufdd0"


def _options_sql(options: dict[str, str]) -> str:
    def lit(v: str) -> str:
        return v.replace("\\", "\\\\").replace("'", "\\'")

    return ", ".join(f"'{k}' '{lit(v)}'" for k, v in options.items())


def create_delimited_table(spark: SparkSession, database: str, table: str, ddl: str, location: str,
                           sep: str = ",", header: bool = True, properties: dict[str, str] | None = None,
                           line_breaks: bool = True) -> str:
    """Creates ``database`` and ``database.table`` if absent; returns the qualified name.

    ``properties`` are set on the table (``TBLPROPERTIES``), also when it existed.
    With ``line_breaks=False`` no value may hold a line break, and large files are split over tasks.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    name = f"{database}.{table}"
    # Blanks at either end of a value are data; quotes are doubled inside quoted values, which may hold line
    # breaks; NULL has a spelling of its own, so empty text stays empty text.
    opts = {"sep": sep, "header": str(header).lower(), "mode": "PERMISSIVE", "quote": '"', "escape": '"',
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": NULL_TEXT,
            "multiLine": str(line_breaks).lower(), "lineSep": "\n"}
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING csv "
              f"OPTIONS ({_options_sql(opts)}) LOCATION '{location}'")
    if properties:
        pairs = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({pairs})")
    return name


def read_delimited(spark: SparkSession, paths: str | Sequence[str], ddl: str, sep: str = ",",
                   header: bool = True, line_breaks: bool = True) -> DataFrame:
    """Delimited files under a declared schema; a cell that does not fit becomes NULL.

    With ``header`` the first line of every file is skipped.  An unquoted
    empty field is NULL; a quoted empty field is empty text.  Quoted values may
    hold line breaks, so one task reads a whole file.  Large files whose values
    are known to hold none are split over tasks with ``line_breaks=False``.
    """
    return (spark.read.schema(ddl)
            .option("sep", sep).option("header", header).option("mode", "PERMISSIVE")
            .option("quote", '"').option("escape", '"').option("nullValue", NULL_TEXT)
            .option("multiLine", line_breaks).option("lineSep", "\n")
            .csv(list(paths) if not isinstance(paths, str) else paths))


def drop_header_rows(df: DataFrame, column: str, header_value: str | None = None) -> DataFrame:
    """Drops rows that repeat a header line: ``column`` equal to its own name."""
    return df.where(~F.coalesce(F.col(column) == F.lit(header_value or column), F.lit(False)))


def load_delimited_files(spark: SparkSession, paths: str | Sequence[str], table: str, sep: str = ",",
                         header: bool = True, header_column: str | None = None, line_breaks: bool = True) -> DataFrame:
    """Appends the rows of delimited files to ``table`` under the table's declared schema.

    One header line per file is skipped; rows repeating the header text in
    ``header_column`` are dropped as well.  ``line_breaks`` is as in :func:`read_delimited`.  Returns the rows that were loaded.
    """
    schema: StructType = spark.table(table).schema
    rows = read_delimited(spark, paths, schema.simpleString()[len("struct<"):-1].replace(":", " "), sep, header, line_breaks)
    if header_column:
        rows = drop_header_rows(rows, header_column)
    rows.write.insertInto(table)
    return rows


def list_catalog(spark: SparkSession, database: str | None = None) -> DataFrame:
    """``(database, table, is_temporary)`` rows: SHOW DATABASES and SHOW TABLES together."""
    dbs = [database] if database else [d.name for d in spark.catalog.listDatabases()]
    rows = [(db, t.name, bool(t.isTemporary)) for db in dbs for t in spark.catalog.listTables(db)]
    return spark.createDataFrame(rows, "database string, table string, is_temporary boolean")


def insert_rows(spark: SparkSession, table: str, rows: Sequence[Sequence]) -> None:
    """Inserts literal rows given in column order, each value cast to its declared type."""
    if not rows:
        return
    schema = spark.table(table).schema
    literal = spark.createDataFrame([tuple(None if v is None else str(v) for v in r) for r in rows],
                                    ", ".join(f"`{f.name}` string" for f in schema.fields))
    typed = literal.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.write.insertInto(table)


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    """``(position, col_name, data_type)`` of ``table`` from the catalog, in declared order."""
    cols = spark.catalog.listColumns(table)
    rows = [(i + 1, c.name, c.dataType.lower()) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "position int, col_name string, data_type string")


_STATS = re.compile(r"(\d+) bytes(?:, (\d+) rows)?")


def table_statistics(spark: SparkSession, table: str) -> DataFrame:
    """Computes statistics into the catalog and reads them back: ``(n_rows, size_bytes)``."""
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")
    info = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Statistics").first()
    match = _STATS.search(info["data_type"]) if info else None
    size = int(match.group(1)) if match else None
    n = int(match.group(2)) if match and match.group(2) else None
    return spark.createDataFrame([(n, size)], "n_rows bigint, size_bytes bigint")


def keyed_upsert(base: DataFrame | None, new: DataFrame, key: Sequence[str], winner: Sequence) -> DataFrame:
    """Merges ``new`` into the keyed table ``base``: one row per key, the greatest ``winner`` wins.

    Rows with a NULL key part are rejected.  ``winner`` is a list of columns or
    expressions compared in order (``max_by`` over a struct), so the merge is
    idempotent and independent of load order or batching.  Aggregation is
    partial per task, so a hot key never gathers its rows in one place.
    """
    rows = new if base is None else base.unionByName(new)
    valid = rows
    for k in key:
        valid = valid.where(F.col(k).isNotNull())
    others = [c for c in rows.columns if c not in key]
    order = F.struct(*winner)
    merged = valid.groupBy(*key).agg(F.max_by(F.struct(*others), order).alias("_row"))
    return merged.select(*key, *[F.col(f"_row.{c}").alias(c) for c in others])


def merge_into_table(spark: SparkSession, table_dir: str, new: DataFrame, key: Sequence[str], winner: Sequence,
                     buckets: int = 64) -> DataFrame:
    """Merges ``new`` rows into the keyed Parquet table in ``table_dir``, and returns the table.

    Rows are kept in ``buckets`` folders by a hash of their key.  Only buckets that new rows fall into are read and
    written again, so a small merge into a large table costs little.  The same rows give the same table in any order
    or batching.  Each merge is first written in full beside the table (``<table_dir>.merging``); if it breaks off while
    it replaces buckets, :func:`publish_merge` finishes it.  The first merge sets the number of buckets for good; one task
    writes a bucket, so a bucket should hold no more than a task can sort, some hundred MB.
    """
    base = spark.read.parquet(table_dir) if table_exists(spark, table_dir) else None
    if base is not None:
        buckets = base.agg(F.max("_buckets")).first()[0] or buckets
        new = new.select(*(c for c in base.columns if c not in ("_bucket", "_buckets")))
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
    new = new.where(" and ".join(f"`{k}` is not null" for k in key))
    if base is not None:
        touched = [r[0] for r in new.select(bucket.alias("b")).distinct().collect()]
        base = base.where(F.col("_bucket").isin(touched)).drop("_bucket", "_buckets")
    merged = keyed_upsert(base, new, key, winner).withColumns({"_buckets": F.lit(buckets), "_bucket": bucket})
    merged.repartition("_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(f"{table_dir}.merging")
    if not table_exists(spark, f"{table_dir}.merging"):  # no rows at all
        return (new if base is None else spark.read.parquet(table_dir)).drop("_bucket", "_buckets")
    return publish_merge(spark, table_dir)


def publish_merge(spark: SparkSession, table_dir: str) -> DataFrame:
    """Replaces the buckets of a table by those of its last merge, and returns the table; doing it twice is harmless."""
    (spark.read.parquet(f"{table_dir}.merging").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_bucket").parquet(table_dir))
    return spark.read.parquet(table_dir).drop("_bucket", "_buckets")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a Parquet table with columns at ``path``."""
    try:
        return bool(spark.read.parquet(path).columns)
    except AnalysisException:
        return False
