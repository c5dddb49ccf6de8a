"""Total orders, global positions, top-k and partition-local ordering.

A global position (1, 2, 3, ... in a total order) must not come from one
unpartitioned window, which would pull every row into a single task.  Here the
rows are range-partitioned and sorted inside each partition, materialised once
so that partition boundaries stay fixed, and each row's position is its index
inside the partition plus the number of rows in all earlier partitions.  Only
one count per partition travels to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 1 << 33


def _as_columns(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_global_position(df: DataFrame, order: Sequence[Column | str], pos_col: str = "pos",
                         partitions: int | None = None) -> DataFrame:
    """Adds ``pos_col`` = 1-based place of each row in the total order ``order``.

    Rows that tie on every order column get distinct, adjacent positions.
    Work is spread over range partitions: ``partitions`` of them when given,
    otherwise as many as adaptive execution sizes from the data (it merges only
    neighbouring ranges, so order is kept).  The sorted rows are checkpointed
    once.
    """
    spark = df.sparkSession
    shared_dir(spark)
    cols = _as_columns(order)
    ranged = (df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols))
    ranged = ranged.sortWithinPartitions(*cols)
    tagged = (ranged.withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.spark_partition_id().cast("long") * F.lit(_PARTITION_SHIFT)))
    tagged = tagged.checkpoint(eager=True)
    # One row per partition: a proven-small table, so it is broadcast.
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        pos_col, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("long"))
    return out.drop("_pid", "_local", "_offset")


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank_col`` 1..k.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps
    its own k best rows and only those are merged, so no full sort happens.
    The rank is then numbered over at most k rows.
    """
    cols = _as_columns(order)
    best = df.orderBy(*cols).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*cols)).cast("int"))


def top_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column | str], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``key`` in ``order``, with ``rank_col`` 1..k.

    Tasks drop what can't be among a key's first ``k`` before the shuffle, so a common key stays small.
    """
    place = F.row_number().over(Window.partitionBy(key).orderBy(*_as_columns(order))).cast("int")
    return df.withColumn(rank_col, place).where(F.col(rank_col) <= k)


def nth_row(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """The row at 1-based position ``n`` of the total order; no row past the end."""
    cols = _as_columns(order)
    return df.orderBy(*cols).offset(n - 1).limit(1)


def sort_within(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """SORT BY: each partition sorted on ``keys``; no order across partitions."""
    return df.sortWithinPartitions(*_as_columns(keys))


def distribute_by(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """DISTRIBUTE BY: all rows with equal ``keys`` land in one partition."""
    if partitions:
        return df.repartition(partitions, *keys)
    return df.repartition(*keys)


def cluster_by(df: DataFrame, keys: Sequence[str], then: Sequence[str] = (),
               partitions: int | None = None) -> DataFrame:
    """CLUSTER BY: distribute on ``keys``, then sort each partition on keys and ``then``."""
    return distribute_by(df, keys, partitions).sortWithinPartitions(*keys, *then)


def head_tail(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """First and last ``n`` rows in ascending ``order``: ``side`` ('head'/'tail') and ``pos``.

    ``pos`` counts from the start for the head and back from the end for the
    tail.  Both ends are bounded top-k selections, never a full sort.
    """
    head = top_k(df, [F.col(c).asc_nulls_first() for c in order], n, "pos")
    tail = top_k(df, [F.col(c).desc_nulls_last() for c in order], n, "pos")
    return (head.withColumn("side", F.lit("head"))
            .unionByName(tail.withColumn("side", F.lit("tail"))))


def with_previous(df: DataFrame, key: str, segment: str, order: Sequence[str], value: str, name: str = "previous") -> DataFrame:
    """Adds ``name``: ``value`` of the row before in the order of each ``key``; null for its first row.

    ``segment`` must rise with ``order``, like the day of a time.  Each segment of a key is a window of its own, and hands
    its last value on to the next segment, so that a key with very many rows is spread over tasks.
    """
    in_segment = Window.partitionBy(key, segment).orderBy(*order)
    last = df.groupBy(key, segment).agg(F.max_by(F.struct(value), F.struct(*order)).alias("_last"))
    handed = last.select(F.col(key).alias("_key"), F.col(segment).alias("_segment"),
                         F.lag(F.col(f"_last.{value}")).over(Window.partitionBy(key).orderBy(segment)).alias("_handed"))
    rows = df.withColumns({"_place": F.row_number().over(in_segment), "_before": F.lag(value).over(in_segment)})
    rows = rows.join(handed, F.col(key).eqNullSafe(F.col("_key")) & F.col(segment).eqNullSafe(F.col("_segment")), "left")
    return rows.select(*df.columns, F.when(F.col("_place") == 1, F.col("_handed")).otherwise(F.col("_before")).alias(name))
