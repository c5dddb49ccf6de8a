"""Ordered text files: merging a corpus into a set number of files and appending to it.

Spark has no line numbers.  A corpus keeps its order in explicit columns; when
text files are read back their order is recovered from the file path, the
block offset and the scan order inside each block (taken at the scan).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordering import with_global_position


def read_text_ordered(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with order columns.

    Columns: ``value``, ``_file``, ``_block``, ``_seq``; ordering by the three
    underscore columns gives file-name order, then line order.
    """
    df = spark.read.text(path)
    return df.select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )


def write_ordered_text(positioned: DataFrame, path: str, files: int, mode: str = "overwrite",
                       pos_col: str = "pos", value_col: str = "value") -> None:
    """Writes ``value_col`` as ``files`` text files, each a contiguous run of ``pos_col``.

    Range partitioning on the position gives every file a contiguous block and
    file names follow position order.
    """
    in_runs(positioned, files, pos_col).select(value_col).write.mode(mode).text(path)


def in_runs(positioned: DataFrame, files: int, pos_col: str = "pos") -> DataFrame:
    """Rows of :func:`with_global_position` in ``files`` partitions, each a contiguous run of ``pos_col``.

    For one file, its task takes the partitions one after another.  They are in order already, so it need not hold and
    sort all rows.
    """
    if files == 1:
        return positioned.coalesce(1)
    return positioned.repartitionByRange(files, pos_col).sortWithinPartitions(pos_col)


def merge_text(df: DataFrame, order: Sequence[Column | str], path: str, files: int = 1,
               value_col: str = "value") -> DataFrame:
    """Compacts ``df`` into ``files`` text files at ``path`` in ``order``.

    Returns ``(pos, value)``: each row's 1-based place in the written order.
    Earlier output at ``path`` is replaced.
    """
    positioned = with_global_position(df, order).select("pos", F.col(value_col).alias("value"))
    write_ordered_text(positioned, path, files)
    return positioned


def append_text(df: DataFrame, order: Sequence[Column | str], path: str, seq: int,
                files: int = 1, value_col: str = "value") -> None:
    """Appends ``df`` in ``order`` as the folder ``seq=<seq>`` under ``path``.

    The zero-padded sequence keeps folders in append order; earlier folders are
    never rewritten.
    """
    positioned = with_global_position(df, order).select("pos", F.col(value_col).alias("value"))
    target = f"{path.rstrip('/')}/seq={seq:06d}"
    write_ordered_text(positioned, target, files, mode="errorifexists")


def read_appended_text(spark: SparkSession, path: str) -> DataFrame:
    """``(pos, value)`` of all folders appended under ``path``, in append order."""
    df = spark.read.text(path)
    ordered = df.select(
        "value", "seq",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    positioned = with_global_position(ordered, ["seq", "_file", "_block", "_seq"])
    return positioned.select("pos", "value")


def skip_header_lines(spark: SparkSession, path: str, n: int = 1) -> DataFrame:
    """Lines of the text files under ``path`` without the first ``n`` lines of each file.

    A file's first lines lie in its first block, which one task reads in
    order, so each line's place in its file is its scan index minus the
    smallest scan index of that file's first block.  Only one row per file is
    aggregated; no file's lines are gathered in one task.  Returns ``value``
    plus the order columns of :func:`read_text_ordered`.
    """
    lines = read_text_ordered(spark, path)
    if n <= 0:
        return lines
    starts = (lines.where(F.col("_block") == 0).groupBy("_file").agg(F.min("_seq").alias("_first")))
    ranked = lines.join(starts, "_file", "left")
    header = (F.col("_block") == 0) & (F.col("_seq") - F.col("_first") < n)
    return ranked.where(~F.coalesce(header, F.lit(False))).drop("_first")


def merge_text_files(spark: SparkSession, path: str, out: str, files: int = 1) -> DataFrame:
    """Compacts the text files under ``path`` into ``files`` files at ``out``, in file-name and line order.

    Returns ``(pos, value)`` of the written lines.
    """
    lines = read_text_ordered(spark, path)
    return merge_text(lines, ["_file", "_block", "_seq"], out, files)
