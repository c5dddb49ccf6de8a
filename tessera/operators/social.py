"""Friend lists: parsing adjacency lines and mutual friends of every pair.

Scale notes.  A naive job ships a user's whole friend list to every pair the
user belongs to, which is quadratic in the degree of hub accounts.  Here every
pair of mutual friends (a, b) expands only the friend list of its
*smaller-degree* endpoint, and each candidate c is then checked against the
other endpoint's edges with a join on the composite key (user, friend).  The
candidate count is bounded by the sum over pairs of min(deg a, deg b), which is
O(m^1.5) for m edges (the degree-ordering argument used for triangle counting),
and no step groups all of a hub's rows into one task except the output array of
a pair itself.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import WHITESPACE_RUN
from tessera.operators.overlap import most_in_common
from tessera.session import checkpoint


class ParsedEdges(NamedTuple):
    edges: DataFrame
    report: DataFrame


def parse_adjacency(lines: DataFrame, user_col: str = "user_id", list_col: str = "friends") -> ParsedEdges:
    """Adjacency lines to a distinct directed edge list ``(user_id, friend_id)``.

    The list text is split on runs of white space with empty tokens dropped.
    Tokens that are not plain base-10 integers are malformed and dropped, a
    user's own id is dropped, several lines of one user are merged.  The
    report holds one row: ``malformed_tokens`` and ``null_lists``.
    """
    tokens = lines.select(
        F.col(user_col).cast("bigint").alias("user_id"),
        F.col(list_col).isNull().alias("_null_list"),
        F.explode_outer(F.filter(F.split(F.col(list_col), WHITESPACE_RUN), lambda t: t != F.lit("")))
        .alias("_token"),
    )
    typed = tokens.withColumn(
        "_friend",
        F.when(F.col("_token").rlike("^[0-9]+$"), F.col("_token").try_cast("bigint")),
    )
    edges = (typed.where(F.col("_friend").isNotNull() & (F.col("_friend") != F.col("user_id")))
             .select("user_id", F.col("_friend").alias("friend_id"))
             .distinct())
    # explode_outer gives a null-list line exactly one row with a null token.
    report = typed.agg(
        F.sum(F.when(F.col("_token").isNotNull() & F.col("_friend").isNull(), 1).otherwise(0))
        .cast("bigint").alias("malformed_tokens"),
        F.sum(F.when(F.col("_null_list"), 1).otherwise(0)).cast("bigint").alias("null_lists"),
    ).fillna(0)
    return ParsedEdges(edges, report)


def friend_pairs(edges: DataFrame) -> DataFrame:
    """Every unordered listed pair ``(user_a < user_b)`` with ``both`` = listed by both sides."""
    und = edges.select(F.least("user_id", "friend_id").alias("user_a"),
                       F.greatest("user_id", "friend_id").alias("user_b"))
    return und.groupBy("user_a", "user_b").agg((F.count(F.lit(1)) == 2).alias("both"))


def common_friends(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Mutual friends of the pairs listed by both sides: ``(user_a, user_b, mutual)``.

    ``edges`` must be distinct ``(user_id, friend_id)``; only pairs with at
    least one common friend appear; ``mutual`` is sorted ascending.
    """
    deg = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("deg"))
    both = pairs.where("both").select("user_a", "user_b")
    with_deg = (both.join(deg.withColumnRenamed("user_id", "user_a").withColumnRenamed("deg", "deg_a"), "user_a")
                .join(deg.withColumnRenamed("user_id", "user_b").withColumnRenamed("deg", "deg_b"), "user_b"))
    # Expand the endpoint with fewer friends; ties go to the smaller id (user_a).
    a_small = F.col("deg_a") <= F.col("deg_b")
    oriented = with_deg.select(
        "user_a", "user_b",
        F.when(a_small, F.col("user_a")).otherwise(F.col("user_b")).alias("_pivot"),
        F.when(a_small, F.col("user_b")).otherwise(F.col("user_a")).alias("_other"),
    )
    candidates = oriented.join(
        edges.select(F.col("user_id").alias("_pivot"), F.col("friend_id").alias("_c")), "_pivot")
    confirmed = candidates.join(
        edges.select(F.col("user_id").alias("_other"), F.col("friend_id").alias("_c")),
        ["_other", "_c"], "left_semi")
    return confirmed.groupBy("user_a", "user_b").agg(F.sort_array(F.collect_list("_c")).alias("mutual"))


def mutual_friends(edges: DataFrame, keep_empty: bool = False) -> DataFrame:
    """``(user_a, user_b, mutual, n_mutual)`` for every listed pair of friends.

    A pair listed by only one side has no mutual friends.  With
    ``keep_empty=False`` pairs without mutual friends are left out.
    """
    pairs = friend_pairs(edges)
    common = common_friends(edges, pairs)
    if keep_empty:
        out = pairs.join(common, ["user_a", "user_b"], "left").select(
            "user_a", "user_b",
            F.coalesce(F.col("mutual"), F.array().cast("array<bigint>")).alias("mutual"))
    else:
        out = common
    return out.withColumn("n_mutual", F.size("mutual").cast("int"))


def friend_suggestions(edges: DataFrame, k: int = 10) -> DataFrame:
    """For each user the ``k`` users who share most friends with them: ``(user_id, rank, suggested_id, n_common)``.

    ``edges`` are distinct ``(user_id, friend_id)``.  Friends list each other; users of whom one lists the other are
    not suggested.
    """
    listed = checkpoint(friend_pairs(edges))
    ends = F.explode(F.array(F.struct(F.col("user_a").alias("item"), F.col("user_b").alias("other")),
                             F.struct(F.col("user_b").alias("item"), F.col("user_a").alias("other"))))
    both_ways = listed.select(ends.alias("e"), "both").select("e.*", "both")
    best = most_in_common(both_ways.where("both"), "item", "other", k, barred=both_ways.select("item", "other"))
    return best.withColumnsRenamed({"item": "user_id", "other": "suggested_id", "n": "n_common"})


def mutual_friends_lines(result: DataFrame) -> DataFrame:
    """One text line per pair in the tuple form ``((a,b),Set(c1, c2))``, ordered by pair."""
    return result.orderBy("user_a", "user_b").select(
        F.format_string("((%d,%d),Set(%s))", "user_a", "user_b",
                        F.array_join(F.col("mutual").cast("array<string>"), ", ")).alias("value"))
