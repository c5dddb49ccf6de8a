"""What each filter of a cleaning chain removes, in every order that the filters could run in.

Five filters can run in 120 orders of five steps.  Which filters a text fails is a mask of five bits, and the mask alone
decides at which step of each order the text goes.  So every mask has one big integer with a 64-bit field for each of the
600 steps, 1 where the text goes.  The integers of a part's texts add up to all 600 counts at once; a field can't overflow
into the next below 2**64 texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import raw
from tessera.session import checkpoint
from tessera.sources.tables import read_table

#: The filters: too few words, too repetitive, too many capitals, odd signs, copy of a text with a smaller id.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 50, 65, 5
SIGNS, CAPITALS = b"#$%&*|", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: UTF-8 bytes that continue a character.
CONTINUED = bytes(range(0x80, 0xC0))

ORDERS = ["".join(p) for p in permutations(FILTERS)]
STEPS = len(FILTERS)
FIELD = 64


@cache
def packed_outcomes(mask: int) -> int:
    """One field for each step of each order, the first lowest: 1 if a text with this mask goes there."""
    total = 0
    for k, order in enumerate(ORDERS):
        failed = [s for s, letter in enumerate(order) if mask >> FILTERS.index(letter) & 1]
        if failed:
            total += 1 << FIELD * (k * STEPS + failed[0])
    return total


def unpack(total: int) -> np.ndarray:
    """The fields of a sum as a table of orders and steps."""
    return np.frombuffer(total.to_bytes(len(ORDERS) * STEPS * FIELD // 8, "little"), "<u8").astype(np.int64).reshape(-1, STEPS)


def _own_failures(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mask of each text but for copies."""
    for part in parts:
        masks = []
        for text in raw(part["text"]):
            text = text or b""
            words = text.split()
            chars = len(text.translate(None, CONTINUED))
            masks.append((len(words) < LEAST_WORDS)
                         | (100 * len(set(words)) < LEAST_DISTINCT * len(words)) << 1
                         | (100 * (len(text) - len(text.translate(None, CAPITALS))) > MOST_CAPITALS * chars) << 2
                         | (len(text.translate(None, SIGNS)) < len(text)) << 3)
        yield pa.RecordBatch.from_arrays([part["doc_id"], part["part"], part["code"], pa.array(masks, pa.int32())],
                                         names=["doc_id", "part", "code", "mask"])


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, part, mask`` for each row of ``docs(doc_id, source, text)``; bit k is set if filter k fails.

    ``part`` is the source, and a null source or text counts as empty.  Words are runs without ASCII white space, case
    kept.  A text is a copy if any row with a smaller ``doc_id`` has the same; rows without ``doc_id`` are no copies
    and have none.  Texts are compared by SHA-256, so that a text with very many copies is one short row.
    """
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text",
                        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("code"))
    rows = checkpoint(texts.mapInArrow(_own_failures, "doc_id long, part string, code binary, mask int"))
    first = (rows.groupBy("code").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last").select("code", "first"))
    copy = F.when(F.col("doc_id") > F.col("first"), 1 << FILTERS.index("E")).otherwise(0)
    return rows.join(first, "code", "left").select("doc_id", "part", F.col("mask").bitwiseOR(copy).alias("mask"))


def _audit(counts: pa.Table) -> pa.Table:
    """The 600 rows of one part, from its few distinct masks."""
    rows = list(zip(*(counts[c].to_pylist() for c in ("mask", "good", "toxic", "n"))))
    n = sum(r[3] for r in rows)
    removed = unpack(sum(packed_outcomes(mask) * n for mask, _, _, n in rows))
    good = unpack(sum(packed_outcomes(mask) * n for mask, good, _, n in rows if good))
    toxic = unpack(sum(packed_outcomes(mask) * n for mask, _, toxic, n in rows if toxic))
    which = np.array([[FILTERS.index(letter) for letter in order] for order in ORDERS])
    failing = np.zeros(STEPS, np.int64)  # what a filter removes if it runs first
    failing[which[:, 0]] = removed[:, 0]
    alone = np.zeros(STEPS, np.int64)  # what it removes if it runs last
    alone[which[:, -1]] = removed[:, -1]
    shapley = np.array([removed[which == f].sum() for f in range(STEPS)])
    columns = {
        "part": [counts["part"][0].as_py()] * which.size,
        "filter_order": np.repeat(ORDERS, STEPS),
        "step": np.tile(np.arange(1, STEPS + 1, dtype=np.int32), len(ORDERS)),
        "kept": (n - removed.cumsum(axis=1)).ravel(), "removed": removed.ravel(),
        "redundant": (failing[which] - removed).ravel(), "unique_fails": alone[which].ravel(),
        "good_lost": good.ravel(), "toxic_lost": toxic.ravel(), "shapley": shapley[which].ravel(),
    }
    return pa.table(columns)


def audit_orders(failures: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order, for each part of ``failures(part, mask, good, toxic)``.

    ``good`` and ``toxic`` say whether losing the text is a loss or a gain; null counts as no.  Returns ``part,
    filter_order, step`` with the texts ``kept`` after the step, ``removed`` there, ``redundant`` (fail the filter,
    gone earlier), ``unique_fails`` (fail no other), ``good_lost``, ``toxic_lost``, and ``shapley``: what the filter
    removes over all orders together.  Texts are counted by mask first, so a part is a few rows however large it is.
    """
    flags = [F.coalesce(F.col(c).cast("boolean"), F.lit(False)).alias(c) for c in ("good", "toxic")]
    counts = failures.select("part", "mask", *flags).groupBy("part", "mask", "good", "toxic").agg(F.count("mask").alias("n"))
    longs = "kept removed redundant unique_fails good_lost toxic_lost shapley".split()
    return counts.groupBy("part").applyInArrow(
        _audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in longs))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents by source, with the good and toxic ones that ``labels`` marks."""
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_orders(failed_filters(read_table(spark, data_dir, "documents")).join(labels, "doc_id", "left"))
