"""Equi-joins that stay balanced when a few keys make most of the output.

A key's cost is the number of pairs it makes: its rows on one side times its rows on the other.  Keys that make more
than a set share of all pairs are found with one aggregate per side.  At most ``1 / share`` keys can, so the list that
reaches the driver is bounded.  Their pairs are dealt to a grid of ``cuts`` x ``cuts`` tasks: the rows of each side are
cut by a hash, and each cut is copied once for every cut of the other side.  Other keys join as usual.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint


def heavy_keys(left: DataFrame, right: DataFrame, key: str, share: float = 0.01) -> list:
    """Keys that make more than ``share`` of the pairs of ``left`` and ``right``."""
    sizes = [side.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias(n)) for side, n in ((left, "_l"), (right, "_r"))]
    pairs = checkpoint(sizes[0].join(sizes[1], key).select(key, (F.col("_l") * F.col("_r")).alias("_pairs")))
    total = pairs.agg(F.sum("_pairs")).first()[0]
    return [] if total is None else [r[0] for r in pairs.where(F.col("_pairs") > share * total).select(key).collect()]


def balanced_join(left: DataFrame, right: DataFrame, key: str, cuts: int | None = None, share: float = 0.01) -> DataFrame:
    """Inner join on ``key`` with the pairs of heavy keys spread over ``cuts`` squared tasks.

    By default the grid has about as many tasks as a shuffle has partitions.  Rows are cut by a hash of all their
    columns, so a repeated task gives the same rows.
    """
    hot = heavy_keys(left, right, key, share)
    if not hot:
        return left.join(right, key)
    cuts = cuts or math.ceil(math.sqrt(int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    every, only = F.sequence(F.lit(0), F.lit(cuts - 1)), F.array(F.lit(0))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        is_hot = F.col(key).isin(hot)
        return (side.withColumn(own, F.when(is_hot, F.pmod(F.xxhash64(*side.columns), F.lit(cuts)).cast("int")).otherwise(0))
                .withColumn(other, F.explode(F.when(is_hot, every).otherwise(only))))

    joined = dealt(left, "_cut_l", "_cut_r").join(dealt(right, "_cut_r", "_cut_l"), [key, "_cut_l", "_cut_r"])
    return joined.drop("_cut_l", "_cut_r")
