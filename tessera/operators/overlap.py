"""Items that have most in common: movies liked by the same users, users with the same friends.

The pairs of items that one value brings together grow with the square of its items, so they are far more than the rows.
They are never shuffled.  Items are dealt to tasks, and each task gets, for every value that its items have, the list of
all items with that value.  It then makes and counts the pairs of its own items, and keeps the best.  The number of tasks
follows from the number of pairs, so a task's counts take about the same memory however large the tables are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import top_per_key
from tessera.operators.skew import balanced_join

# Long lists travel in pieces of about this many items, so that a value with very many is spread over tasks.
_PIECE = 1000


def most_in_common(rows: DataFrame, item: str, value: str, k: int, barred: DataFrame | None = None,
                   pairs_per_task: int = 1_000_000) -> DataFrame:
    """For each item the ``k`` others that share most values with it: ``(item, rank, other, n)``, ties to the smaller other.

    ``rows`` are distinct pairs of ``item`` and ``value`` without nulls.  ``barred`` has pairs ``(item, other)`` to leave out.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(item).alias("item"), F.col(value).alias("value"))
    sizes = rows.groupBy("value").agg(F.count(F.lit(1)).alias("_size"))
    pairs = sizes.agg(F.sum(F.col("_size").cast("double") * F.col("_size"))).first()[0] or 0
    tasks = max(math.ceil(pairs / pairs_per_task), spark.sparkContext.defaultParallelism)
    task = F.pmod(F.xxhash64("item"), F.lit(tasks)).cast("int").alias("_task")

    own = rows.groupBy("value", task).agg(F.collect_list("item").alias("_items"))
    piece = F.pmod(F.xxhash64("item"), F.ceil(F.col("_size") / _PIECE)).alias("_piece")
    lists = rows.join(sizes, "value").groupBy("value", piece).agg(F.collect_list("item").alias("_others")).drop("_piece")
    met = balanced_join(own, lists, "value").select("_task", "_items", "_others", F.lit(True).alias("_shared"))
    if barred is not None:
        met = met.unionByName(barred.select(task, F.array("item").alias("_items"), F.array("other").alias("_others"),
                                            F.lit(False).alias("_shared")))
    counted = (met.repartitionById(tasks, "_task")
               .select("_task", F.explode("_items").alias("item"), "_others", "_shared")
               .select("_task", "item", F.explode("_others").alias("other"), "_shared").where("item != other")
               .groupBy("_task", "item", "other").agg(F.count(F.lit(1)).alias("n"), F.min("_shared").alias("_shared"))
               .where("_shared"))
    best = top_per_key(counted, ["_task", "item"], [F.col("n").desc(), F.col("other")], k)
    return best.select("item", "rank", "other", "n")
