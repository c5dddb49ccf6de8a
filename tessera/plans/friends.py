"""Friendship jobs over ``friend_lists`` (user id and a white-space list of friend ids)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import social
from tessera.session import checkpoint, fresh_dir
from tessera.sources.sinks import materialize, text_sink
from tessera.sources.tables import read_table


def friend_edges_with_report(spark: SparkSession, data_dir: str) -> social.ParsedEdges:
    """Clean directed edges and the one-row report of malformed tokens and null lists."""
    return social.parse_adjacency(read_table(spark, data_dir, "friend_lists"))


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed friendships ``(user_id, friend_id)`` parsed from the raw lines."""
    return friend_edges_with_report(spark, data_dir).edges


def mutual_friends_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common friends of every listed pair, keeping pairs that have none."""
    return social.mutual_friends(checkpoint(friend_edges(spark, data_dir)), keep_empty=True)


def mutual_friends(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Common friends of every pair that has some, also written as ordered text lines.

    The result is materialised once; the text lines ``((a,b),Set(c, d))`` are
    written from it to ``out_dir`` (a fresh folder under the shared folder by
    default) in pair order.
    """
    result = materialize(social.mutual_friends(checkpoint(friend_edges(spark, data_dir)), keep_empty=False),
                         "mutual-friends")
    text_sink(social.mutual_friends_lines(result), out_dir or fresh_dir(spark, "mutual-friends-text"))
    return result


def friend_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users each user may know: not yet friends, but with most friends in common."""
    return social.friend_suggestions(friend_edges(spark, data_dir), k)


# Edges as the job defines them, for checking in DuckDB.
FRIEND_EDGES_SQL = r"""
WITH tok AS (
  SELECT user_id, unnest(regexp_split_to_array(friends, '[ \t\n\r\f]+')) AS t
  FROM friend_lists WHERE friends IS NOT NULL
)
SELECT DISTINCT user_id, CAST(t AS BIGINT) AS friend_id
FROM tok
WHERE regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
  AND CAST(t AS BIGINT) <> user_id
"""

MUTUAL_FRIENDS_ALL_SQL = f"""
WITH e AS ({FRIEND_EDGES_SQL}),
pairs AS (
  SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
         count(*) = 2 AS both_sides
  FROM e GROUP BY 1, 2
),
common AS (
  SELECT p.user_a, p.user_b, list_sort(list(ea.friend_id)) AS mutual
  FROM pairs p
  JOIN e ea ON ea.user_id = p.user_a
  JOIN e eb ON eb.user_id = p.user_b AND eb.friend_id = ea.friend_id
  WHERE p.both_sides
  GROUP BY 1, 2
)
SELECT p.user_a, p.user_b, coalesce(c.mutual, []::BIGINT[]) AS mutual,
       CAST(len(coalesce(c.mutual, []::BIGINT[])) AS INTEGER) AS n_mutual
FROM pairs p LEFT JOIN common c USING (user_a, user_b)
"""

MUTUAL_FRIENDS_SQL = f"""
SELECT * FROM ({MUTUAL_FRIENDS_ALL_SQL}) WHERE n_mutual > 0
"""


def friend_edge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: malformed friend tokens and null friend lists in the raw lines."""
    return friend_edges_with_report(spark, data_dir).report


FRIEND_EDGE_REPORT_SQL = r"""
WITH tok AS (SELECT unnest(regexp_split_to_array(friends, '[ \t\n\r\f]+')) AS t FROM friend_lists)
SELECT CAST((SELECT count(*) FROM tok WHERE t <> '' AND NOT (regexp_full_match(t, '[0-9]+')
                                                          AND TRY_CAST(t AS BIGINT) IS NOT NULL)) AS BIGINT)
         AS malformed_tokens,
       CAST((SELECT count(*) FROM friend_lists WHERE friends IS NULL) AS BIGINT) AS null_lists
"""

FRIEND_SUGGESTIONS_SQL = f"""
WITH e AS ({FRIEND_EDGES_SQL}),
f AS (SELECT a.user_id, a.friend_id FROM e a JOIN e b ON a.user_id = b.friend_id AND a.friend_id = b.user_id),
c AS (SELECT a.user_id, b.user_id AS suggested_id, count(*) AS n_common
      FROM f a JOIN f b ON a.friend_id = b.friend_id AND a.user_id <> b.user_id GROUP BY ALL),
r AS (SELECT user_id, suggested_id, n_common,
             CAST(row_number() OVER (PARTITION BY user_id ORDER BY n_common DESC, suggested_id) AS INTEGER) AS rank
      FROM c WHERE NOT EXISTS (SELECT 1 FROM e WHERE (e.user_id = c.user_id AND e.friend_id = c.suggested_id)
                                                 OR (e.user_id = c.suggested_id AND e.friend_id = c.user_id)))
SELECT user_id, rank, suggested_id, n_common FROM r WHERE rank <= 10
"""
