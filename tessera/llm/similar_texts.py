"""Documents that share most of their word shingles, by exact Jaccard similarity.

Texts with equal shingle sets become one class first, so that copies cost nothing later.  Class representatives
that may be linked are brought together by min-hash bands, whose number makes missing a linked pair less likely
than ``MISS``.  Within each neighbourhood a T-occurrence search decides every link exactly: it merges the short
inverted lists of a document's shingles, and probes the long ones only for candidates that can still reach the
required overlap (DivideSkip).  Large neighbourhoods are searched block against block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.texts import lists, mix, raw, shingle_set, small_parts
from tessera.session import checkpoint
from tessera.sources.tables import read_table

#: Chance that a linked pair shares no band, at the similarity where that is likeliest.
MISS = 1e-9
#: Shingles of the documents that one search task holds from each of its two blocks.
BLOCK_SHINGLES = 3_000_000


def band_shape(percent: int) -> tuple[int, int]:
    """Bands and rows per band of the min-hash sketch for a similarity of ``percent`` or more."""
    t = percent / 100
    if t >= 1:
        return 1, 1
    rows = max(1, round(math.log(0.27) / math.log(t)))
    return math.ceil(math.log(MISS) / math.log(1 - t**rows)), rows


def _signature(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a whole shingle set."""
    return int(shingles.sum().view(np.int64)), int(mix(shingles + np.uint64(1)).sum().view(np.int64))


@cache
def _hashes(n: int) -> tuple[np.ndarray, np.ndarray]:
    """What ``n`` hash functions flip and multiply their input by."""
    rng = np.random.default_rng(7)
    return rng.integers(0, 1 << 32, n, np.uint32), rng.integers(0, 1 << 32, n, np.uint32) | np.uint32(1)


def _bands(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One code per band, equal for two sets if all of the band's minimum hashes are."""
    flip, factor = _hashes(bands * rows)
    lows = np.full(bands * rows, np.uint32(0xFFFFFFFF))
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(high), 128):  # a part that stays in the processor's cache
        part = high[at:at + 128, None] ^ flip
        part *= factor
        np.minimum(lows, part.min(axis=0), out=lows)
    code = np.arange(bands, dtype=np.uint64)
    for column in lows.reshape(bands, rows).T:
        code = mix(code + column)
    return code.view(np.int64)


def _sketches(size: int, bands: int, rows: int):
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(parts):
            sets = [shingle_set(text, size) for text in raw(part["text"])]
            signs = np.array([_signature(x) for x in sets], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([len(x) for x in sets], pa.int64()), pa.array(signs[:, 0]),
                 pa.array(signs[:, 1]),
                 lists([_bands(x, bands, rows) if len(x) else np.empty(0, np.int64) for x in sets], pa.int64())],
                names=["doc_id", "n_shingles", "sign_a", "sign_b", "bands"])
    return run


def _member_sets(size: int):
    """Shingle sets of the texts whose signature is the expected one."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(parts):
            sets = [shingle_set(text, size) for text in raw(part["text"])]
            keep = [k for k, (x, sign) in enumerate(zip(sets, part["sign_a"].to_pylist())) if _signature(x)[0] == sign]
            rest = part.select(["doc_id", "hood", "low", "high"]).take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rest.columns, lists([sets[k].view(np.int64) for k in keep], pa.int64())],
                                             names=[*rest.schema.names, "shingles"])
    return run


class Forest:
    """Union-find over positions, whose roots are the smallest positions."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def root(self, k: int) -> int:
        while self.up[k] != k:
            self.up[k] = self.up[self.up[k]]
            k = self.up[k]
        return int(k)

    def roots(self, ks: np.ndarray) -> np.ndarray:
        found = self.up[ks]
        while not np.array_equal(found, above := self.up[found]):
            found = above
        return found

    def link(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self.up[max(a, b)] = min(a, b)


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of another in its component (or its own), linking sets of Jaccard >= ``percent``.

    ``sets`` are sorted distinct arrays in ascending order of length.  Each set in turn is the query of a
    T-occurrence search over the earlier ones that are long enough.  Candidates that already share the query's
    component are not looked at again, because another link would not change it.
    """
    sizes = np.array([len(x) for x in sets])
    n, forest = len(sets), Forest(len(sets))
    owner = np.repeat(np.arange(n), sizes)
    _, token = np.unique(np.concatenate(sets) if sets else np.empty(0), return_inverse=True)
    ends = np.cumsum(sizes)
    postings = np.sort(token.astype(np.int64) * n + owner)
    for q in range(1, n):
        first = int(np.searchsorted(sizes, -(-percent * sizes[q] // 100)))
        need = -(-percent * sizes[q] // 100)
        if first >= q:
            continue
        mine = token[ends[q] - sizes[q]:ends[q]] * n
        start, stop = np.searchsorted(postings, mine + first), np.searchsorted(postings, mine + q)
        length = stop - start
        order = np.argsort(length)
        if not length[order[-1]]:
            continue
        # Long lists: as many as keep a probe per candidate cheaper than merging them.
        aside = min(need - 1, int(need / (1 + np.log2(1 + length[order[-1]]))))
        short, long = order[:len(order) - aside], order[len(order) - aside:]
        spans = length[short]
        at = np.repeat(start[short] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        seen = np.bincount(postings[at] % n - first, minlength=q - first)
        near = np.flatnonzero(seen >= max(1, need - aside))
        near = near[np.argsort(-seen[near], kind="stable")]
        while len(near):
            near = near[forest.roots(near + first) != forest.root(q)]
            # The likeliest candidate of each component goes first; the others only if it fails.
            _, best = np.unique(forest.roots(near + first), return_index=True)
            tried = near[best]
            keys = mine[long][:, None] + (tried + first)
            found = np.searchsorted(postings, keys.ravel())
            hit = (postings[np.minimum(found, len(postings) - 1)] == keys.ravel()).reshape(keys.shape).sum(axis=0)
            shared = seen[tried] + hit
            for k in tried[100 * shared >= percent * (sizes[q] + sizes[tried + first] - shared)]:
                forest.link(q, int(k) + first)
            near = np.delete(near, best)
    return forest.roots(np.arange(n))


def _search(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("doc_id")
        sets = [np.asarray(x, np.int64) for x in group["shingles"]]
        order = np.lexsort([group["doc_id"], [len(x) for x in sets]])
        ids = group["doc_id"].to_numpy()[order]
        links = pd.DataFrame({"u": ids, "v": ids[linked_sets([sets[k] for k in order], percent)]})
        return links[links["u"] != links["v"]]
    return run


def similarity_classes(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs(doc_id, text)``.

    A document's set holds its distinct runs of ``size`` words (lower-case A-Z, split at white space), or its
    whole word sequence if that is shorter.  Two documents link when their sets' Jaccard similarity is at least
    ``percent`` hundredths; ``component_id`` is the smallest ``doc_id`` that links lead to.  A null or wordless
    text has no shingles and is alone.  Rows without ``doc_id`` are left out; repeated rows are returned as often
    as they come.  Other columns are ignored.
    """
    bands, rows = band_shape(percent)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sketches = checkpoint(docs.mapInArrow(
        _sketches(size, bands, rows), "doc_id long, n_shingles long, sign_a long, sign_b long, bands array<long>"))
    sign = ["n_shingles", "sign_a", "sign_b"]
    classes = sketches.where("n_shingles > 0").groupBy(*sign).agg(F.min("doc_id").alias("head"))

    posts = (sketches.join(classes.withColumnRenamed("head", "doc_id"), [*sign, "doc_id"], "left_semi")
             .select("doc_id", F.explode("bands").alias("band")))
    heads = posts.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("top")).where("low < top")
    near = posts.join(heads, "band").select(F.col("doc_id").alias("u"), F.col("low").alias("v"))
    hoods = connected_components(near).select(F.col("vertex").alias("doc_id"), F.col("component").alias("hood"))

    members = hoods.join(classes.withColumnRenamed("head", "doc_id"), "doc_id")
    blocks = members.groupBy("hood").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    members = (members.join(blocks, "hood").select("doc_id", "hood", "sign_a", block.alias("own"), other.alias("other"))
               .select("doc_id", "hood", "sign_a", F.least("own", "other").alias("low"),
                       F.greatest("own", "other").alias("high")))
    sets = docs.join(members.hint("shuffle_hash"), "doc_id").mapInArrow(
        _member_sets(size), "doc_id long, hood long, low long, high long, shingles array<long>")
    links = sets.groupBy("hood", "low", "high").applyInPandas(_search(percent), "u long, v long")

    labels = connected_components(links).select(F.col("vertex").alias("head"), "component")
    named = classes.join(labels, "head", "left").select(*sign, F.coalesce("component", "head").alias("component_id"))
    return sketches.join(named, sign, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share 85 percent of their four-word shingles."""
    return similarity_classes(read_table(spark, data_dir, "documents"), size=4, percent=85)
