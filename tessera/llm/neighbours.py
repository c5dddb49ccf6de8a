"""Nearest neighbours by inner product, through a permutation index.

A fixed number of vectors serve as pivots.  A vector is represented by its ``PREFIX`` nearest pivots in order, and
posted under each of them with its place in that order.  For a query, the lists of its own nearest pivots are merged
into Spearman footrule distances between the orders.  The vectors whose orders are closest are then ranked by their
true inner products.  A long vector is near to more queries than a short one.  So that its order shows that, each vector
gets one more component, which brings all to the same length; then the nearest ones have the largest inner products.
Vectors and queries meet in blocks, so no task holds more than one block of either.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint
from tessera.sources.tables import read_table

#: Sampled vectors that all others are ordered by.
PIVOTS = 256
#: Nearest pivots that represent a vector.
PREFIX = 64
#: Share of a block whose true products are computed for a query, and the least number of vectors.
SHORTLIST, SHORTLIST_LEAST = 0.2, 500
#: Distinct vectors and distinct queries in one block.
VECTOR_BLOCK, QUERY_BLOCK = 16_384, 4_096


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more component, which makes all of them ``longest`` long."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def _orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each vector, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :PREFIX]


class InvertedFile:
    """One block's vectors, posted under their nearest pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, longest: float):
        self.ids, self.vectors = ids, vectors
        orders = _orders(lifted(vectors, longest), pivots)
        self.width = orders.shape[1]
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        self.row, self.place = by_pivot // self.width, (by_pivot % self.width).astype(np.int32)
        self.ends = np.searchsorted(orders.ravel()[by_pivot], np.arange(len(pivots) + 1))

    def search(self, query: np.ndarray, order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` nearest vectors found, nearest first, ties to smaller ids."""
        # The footrule distance is a constant less twice this sum over shared pivots.
        close = np.zeros(len(self.ids), np.int32)
        for place, pivot in enumerate(order):
            post = slice(self.ends[pivot], self.ends[pivot + 1])
            close[self.row[post]] += self.width - np.maximum(self.place[post], np.int32(place))
        keep = min(len(close), max(SHORTLIST_LEAST, int(SHORTLIST * len(close))))
        rows = np.argpartition(-close, keep - 1)[:keep]
        score = self.vectors[rows] @ query
        if len(score) > k:
            good = score >= np.partition(score, -k)[-k]
            rows, score = rows[good], score[good]
        best = np.lexsort([self.ids[rows], -score])[:k]
        return self.ids[rows][best], score[best]


def _search(pivots: np.ndarray, longest: float, k: int):
    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            index = InvertedFile(vectors["head"].to_numpy(), np.stack(vectors["embedding"]).astype(float), pivots, longest)
            asked = np.stack(queries["embedding"]).astype(float)
            for head, query, order in zip(queries["head"], asked, _orders(np.pad(asked, ((0, 0), (0, 1))), pivots)):
                ids, score = index.search(query, order, k)
                found.append((np.full(len(ids), head), ids, score))
        columns = map(np.concatenate, zip(*found)) if found else ([], [], [])
        return pd.DataFrame(dict(zip(("query_head", "head", "score"), columns)))
    return run


def _nearest_first(by: str, column: str, k: int):
    return lambda df: (df.withColumn("rank", F.row_number().over(
        Window.partitionBy(by).orderBy(F.desc("score"), column))).where(F.col("rank") <= k))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other vectors of each query row of ``vectors(vec_id, embedding)``, by largest inner product.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double precision; ties go
    to the smaller ``vec_id``.  Vectors that are null, all zero or hold a null or non-finite component take no part,
    nor do those whose length is not the commonest, or rows without ``vec_id``.  Repeated rows count once; other
    columns are ignored.  Equal vectors are indexed once, and only the ``k + 1`` smallest ids of each can matter.
    """
    spark = vectors.sparkSession
    usable = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", "embedding", is_query.alias("asks")).where(F.col("vec_id").isNotNull() & usable)
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = length["n"] if length else 0
    rows = rows.where(F.size("embedding") == length).distinct()

    copies = Window.partitionBy("embedding").orderBy("vec_id")
    classes = checkpoint(rows.withColumn("nth", F.row_number().over(copies)).where(F.col("nth") <= k + 1)
                         .groupBy("embedding").agg(F.min("vec_id").alias("head"), F.collect_list("vec_id").alias("ids")))
    asking = rows.where("asks").select("vec_id", "embedding").join(classes.select("embedding", "head"), "embedding")
    asking = checkpoint(asking.select(F.col("vec_id").alias("query_id"), "head", "embedding"))
    asked = asking.select("head", "embedding").distinct()

    pivots = classes.orderBy(F.xxhash64("embedding"), "head").limit(PIVOTS).select("embedding").collect()
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    longest = classes.agg(F.sqrt(F.max(squares))).first()[0] or 0.0
    pivots = lifted(np.array([r[0] for r in pivots], float).reshape(len(pivots), length), longest)
    vector_blocks, query_blocks = classes.count() // VECTOR_BLOCK + 1, asked.count() // QUERY_BLOCK + 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in one of its own blocks, once for every block of the other side."""
        return df.select("head", "embedding", F.pmod(F.xxhash64("head"), F.lit(blocks)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1))).alias(other))

    index = dealt(classes, "v", vector_blocks, "q", query_blocks)
    asked = dealt(asked, "q", query_blocks, "v", vector_blocks)
    found = index.groupBy("v", "q").cogroup(asked.groupBy("v", "q")).applyInPandas(
        _search(pivots, longest, k + 1), "query_head long, head long, score double")

    found = found.transform(_nearest_first("query_head", "head", k + 1)).drop("rank")
    found = found.join(classes.select("head", F.explode("ids").alias("vec_id")), "head")
    found = found.transform(_nearest_first("query_head", "vec_id", k + 1)).select("query_head", "vec_id", "score")
    return (asking.select("query_id", F.col("head").alias("query_head")).join(found, "query_head")
            .where("query_id <> vec_id").transform(_nearest_first("query_id", "vec_id", k))
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
