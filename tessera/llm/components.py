"""Connected components of an edge list, as repeated joins and minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint


def _lowest(pairs: DataFrame) -> DataFrame:
    """Each ``u`` of ``pairs(u, v)`` with ``low``, the smallest of itself and its neighbours."""
    return pairs.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex of ``edges(u, v)``; the component is its smallest vertex.

    Alternates two steps until nothing changes: neighbours above a vertex move to its lowest neighbour, then
    those below it do.  That takes a logarithmic number of passes, also on long chains.  A vertex with very many
    neighbours never meets them in one task: minimums combine before the shuffle, and the joins have one row per
    vertex on one side, so that Spark can split the other.  Self-loops are ignored.
    """
    pairs = checkpoint(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                       .distinct())
    digest = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        raised = (both.join(_lowest(both), "u").where("v > u")
                  .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        lows = _lowest(raised)
        pairs = checkpoint(raised.join(lows, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                           .unionByName(lows.select("u", F.col("low").alias("v"))).distinct())
        before, digest = digest, pairs.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if digest == before:
            break
    return (pairs.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
            .unionByName(pairs.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct()))
