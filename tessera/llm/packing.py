"""Documents packed into training sequences of a fixed window, planned on the histogram of lengths.

A document's whole windows stand alone; its shorter rest shares a window with others.  Rests are counted by length,
rounded up to ``UNIT``.  Every combination of up to ``DEPTH`` lengths that fills the window is a candidate, and
non-negative least squares finds how often to use each so that all counts are met as closely as possible.  Repeat
counts are rounded down to what is there.  Rests that no combination took are packed greedily, each starting where
the one before ended, and cut at the window's end.  The plan depends on the histogram alone, whose size is fixed;
ranks and running totals place the documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.texts import lists
from tessera.llm.token_files import pack, unpack
from tessera.llm.tokens import encoder, share_tokenizer
from tessera.session import checkpoint, fresh_dir
from tessera.sources.tables import read_table

#: Lengths are planned in steps of this many tokens.
UNIT = 16
#: Most documents in one planned sequence.
DEPTH = 3
#: Rows that one slice of a running total holds.
SLICE = 200_000


def combinations(units: int, depth: int = DEPTH) -> list[tuple[int, ...]]:
    """All descending tuples of up to ``depth`` positive lengths that add up to ``units``."""
    def grow(left: int, most: int, parts: int) -> Iterator[tuple[int, ...]]:
        if left == 0:
            yield ()
        elif parts:
            for first in range(min(left, most), -(-left // parts) - 1, -1):
                for rest in grow(left - first, first, parts - 1):
                    yield first, *rest
    return list(grow(units, units, depth))


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that makes ``a @ x`` closest to ``b``, by Lawson and Hanson's active-set method."""
    n = a.shape[1]
    x, free = np.zeros(n), np.zeros(n, bool)
    for _ in range(3 * n):
        slope = np.where(free, -np.inf, a.T @ (b - a @ x))
        if (k := int(slope.argmax())) < 0 or slope[k] <= 1e-7 * max(1.0, np.abs(b).max()):
            break
        free[k] = True
        while True:
            trial = np.zeros(n)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (trial <= 1e-9)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x = x + step * (trial - x)
            free &= x > 1e-9
            x[~free] = 0
        x = trial
    return x


def plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations and how often to use each, for ``counts[k]`` rests of ``k`` units; never more than there are."""
    units = len(counts) - 1
    options = combinations(units)
    uses = np.zeros((units + 1, len(options)))
    for k, parts in enumerate(options):
        np.add.at(uses[:, k], list(parts), 1)
    repeats, left, chosen = nonnegative_least_squares(uses, counts.astype(float)), counts.copy(), []
    for k in np.argsort(-repeats, kind="stable"):
        need = uses[:, k].astype(np.int64)
        times = min(int(np.ceil(repeats[k])), int(np.min(left[need > 0] // need[need > 0])))
        if times > 0:
            left -= times * need
            chosen.append((options[k], times))
    return chosen


def _tokenised(tokenizer, window: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, step = encoder(tokenizer).encode, 4 * window
        for part in parts:
            ids = [ids + end for ids in encode(part["text"])]
            cut = [len(x) // step * step for x in ids]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([len(x) // 4 for x in ids], pa.int64()),
                 lists([np.array([zlib.crc32(x[k:k + step]) for k in range(0, c, step)], np.int64)
                        for x, c in zip(ids, cut)], pa.int64()),
                 pa.array([(len(x) - c) // 4 for x, c in zip(ids, cut)], pa.int64()),
                 pa.array([zlib.crc32(x[c:]) for x, c in zip(ids, cut)], pa.int64()),
                 pa.array([pack(np.frombuffer(x[c:], "<u4")) for x, c in zip(ids, cut)], pa.binary())],
                names=["doc_id", "doc_tokens", "windows", "rest", "rest_crc32", "rest_ids"])
    return run


def _cut_checksums(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        crc = [zlib.crc32(unpack(ids)[a:a + n].astype("<u4").tobytes())
               for ids, a, n in zip(*(part[c].to_pylist() for c in ("rest_ids", "skip", "length")))]
        yield pa.RecordBatch.from_arrays([*part.drop_columns(["rest_ids", "skip"]).columns, pa.array(crc, pa.int64())],
                                         names=[*(n for n in part.schema.names if n not in ("rest_ids", "skip")), "ids_crc32"])


def _running_total(df: DataFrame, value: str, name: str, slices: int, by: list[str]) -> DataFrame:
    """Adds to each row the sum of ``value`` over all rows ahead of it (within equal ``by``), in a fixed order.

    Rows are dealt to ``slices`` by hash.  A window totals each slice, and the slices' sums, a small table, say
    where each one starts.
    """
    df = df.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "rest_crc32"), F.lit(slices)))
    ahead = (df.groupBy(*by, "_slice").agg(F.sum(value).alias("_sum"))
             .withColumn("_ahead", F.sum("_sum").over(Window.partitionBy(*by).orderBy("_slice")) - F.col("_sum"))
             .drop("_sum"))
    inner = Window.partitionBy(*by, "_slice").orderBy("doc_id", "rest_crc32", "doc_tokens").rowsBetween(
        Window.unboundedPreceding, 0)
    return (df.withColumn("_in", F.sum(value).over(inner) - F.col(value)).join(ahead, [*by, "_slice"])
            .withColumn(name, (F.col("_ahead") + F.col("_in")).cast("long")).drop("_slice", "_in", "_ahead"))


def pack_documents(docs: DataFrame, window: int = 2048, end_id: int = 1, tokenizer_path: str | None = None) -> DataFrame:
    """The pieces of ``docs(doc_id, text)`` and where each lies, for sequences of up to ``window`` tokens.

    A document is its text's ids followed by ``end_id``; a null text is empty.  Each id lies in exactly one piece.
    Returns ``doc_id``, ``start`` (ids of the document ahead of the piece), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence, which
    pieces fill from 0 without gaps.  Rows without ``doc_id`` are left out, repeated rows are packed as often as they
    come, and other columns are ignored.  ``window`` is a multiple of UNIT.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "tokenised")
    docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        _tokenised(share_tokenizer(spark, tokenizer_path), window, end_id),
        "doc_id long, doc_tokens long, windows array<long>, rest long, rest_crc32 long, rest_ids binary",
    ).write.parquet(path)
    table = spark.read.parquet(path)
    slices = table.count() // SLICE + 1

    rests = table.where("rest > 0").select("doc_id", "doc_tokens", "rest", "rest_crc32",
                                           F.ceil(F.col("rest") / UNIT).cast("int").alias("units"))
    counts = np.zeros(window // UNIT + 1, np.int64)
    for units, n in rests.groupBy("units").count().collect():  # one row per length step
        counts[units] = n
    slots, taken, sequences = [], np.zeros_like(counts), 0
    for parts, times in plan(counts):
        for place, units in enumerate(parts):
            slots.append((units, int(taken[units]), int(taken[units]) + times, sequences, place))
            taken[units] += times
        sequences += times
    slots = spark.createDataFrame(slots, "units int, low long, high long, first long, place int")

    ranked = _running_total(rests.withColumn("one", F.lit(1)), "one", "rank", slices, ["units"])
    placed = checkpoint(ranked.alias("r").join(
        F.broadcast(slots.alias("s")), F.expr("r.units = s.units and r.rank >= s.low and r.rank < s.high"), "left")
        .select("doc_id", "doc_tokens", "rest", "rest_crc32", "place", F.expr("first + rank - low").alias("sequence_id")))

    mates = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("doc_tokens") - F.col("rest")
    planned = placed.where("place is not null").select(
        "doc_id", start.alias("start"), F.col("rest").alias("length"), F.col("rest_crc32").alias("ids_crc32"),
        "doc_tokens", "sequence_id", (F.sum("rest").over(mates) - F.col("rest")).alias("offset"))

    poured = _running_total(placed.where("place is null"), "rest", "at", slices, [])
    room = F.lit(window) - F.col("at") % window
    poured = poured.select("*", F.explode(F.expr(f"""filter(array(
        named_struct('skip', 0L, 'length', least(rest, {window} - at % {window})),
        named_struct('skip', {window} - at % {window}, 'length', rest - ({window} - at % {window}))),
        p -> p.length > 0)""")).alias("piece")).withColumn("cut", room < F.col("rest")).select(
        "doc_id", (start + F.col("piece.skip")).alias("start"), "piece.length", "rest_crc32", "doc_tokens",
        (F.lit(sequences) + F.floor((F.col("at") + F.col("piece.skip")) / window)).alias("sequence_id"),
        ((F.col("at") + F.col("piece.skip")) % window).alias("offset"), "piece.skip", "cut")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    whole = poured.where("not cut").withColumnRenamed("rest_crc32", "ids_crc32").select(columns)
    key = ["doc_id", "doc_tokens", "rest_crc32"]
    cut = (table.select(*key, "rest_ids").dropDuplicates(key).join(poured.where("cut").hint("shuffle_hash"), key)
           .select("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "skip", "rest_ids")
           .mapInArrow(_cut_checksums, "doc_id long, start long, length long, doc_tokens long, sequence_id long, "
                                       "offset long, ids_crc32 long").select(columns))

    rest_tokens = placed.where("place is null").agg(F.sum("rest")).first()[0] or 0
    used = sequences + -(-rest_tokens // window)
    full = _running_total(table.where("size(windows) > 0").select(
        "doc_id", "doc_tokens", "rest_crc32", "windows", F.size("windows").alias("n")), "n", "at", slices, [])
    full = full.select("doc_id", "doc_tokens", "at", F.posexplode("windows").alias("k", "ids_crc32")).select(
        "doc_id", (F.col("k") * F.lit(window)).cast("long").alias("start"), F.lit(window).cast("long").alias("length"),
        "ids_crc32", "doc_tokens", (F.lit(used) + F.col("at") + F.col("k")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    return planned.unionByName(whole).unionByName(cut).unionByName(full)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
