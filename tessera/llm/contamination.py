"""Benchmark passages inside documents, found by greedy string tiling.

Documents and benchmark items are compared as word sequences.  Shared runs of ``MIN_TILE`` words seed the search:
their Karp-Rabin codes are looked up in an index of the benchmark, and only items whose words such seeds cover far
enough go on.  Running codes then find the longest run that text and item share and that is not marked yet.  It is
marked as a tile, and the search repeats with what is left, until no run of ``MIN_TILE`` words is.  No word counts
twice, on either side, and the order of the tiles does not matter, so a passage whose parts were moved around is found
like an intact one.  Memory grows with the text and the item, however often their words repeat.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import mix, small_parts
from tessera.session import unique_name
from tessera.sources.tables import read_table

#: Words in the shortest match that counts.
MIN_TILE = 4
#: Characters of benchmark text that one pass over the documents holds in each task.
BLOCK_CHARS = 5_000_000

_WORD = re.compile(r"\w+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def running_codes(ids: np.ndarray, size: int) -> np.ndarray:
    """The Karp-Rabin code of every run of ``size`` word numbers, put together from runs of half the size."""
    if size == 1 or len(ids) < size:
        return mix(ids)[:max(0, len(ids) - size + 1)]
    half = running_codes(ids, size // 2)
    code = half[:len(half) - size // 2] * _BASE + half[size // 2:]
    return code[:-1] * _BASE + mix(ids)[size - 1:] if size % 2 else code


class Vocabulary(dict):
    """Word numbers from 1; 0 for any other word."""

    def __missing__(self, word: str) -> int:
        return 0


class Benchmark:
    """Benchmark items with an index of their word runs."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        texts = [words(text) for _, text in items]
        self.vocabulary = Vocabulary((w, k) for k, w in enumerate(dict.fromkeys(w for t in texts for w in t), 1))
        self.items = [np.array([self.vocabulary[w] for w in t], np.uint64) for t in texts]
        codes = [running_codes(x, MIN_TILE) for x in self.items]
        code = np.concatenate([*codes, np.empty(0, np.uint64)])
        order = np.argsort(code, kind="stable")
        self.code = code[order]
        self.item = np.repeat(np.arange(len(codes)), [len(x) for x in codes])[order]
        self.at = np.concatenate([*(np.arange(len(x)) for x in codes), np.empty(0, np.int64)]).astype(np.int64)[order]

    def candidates(self, ids: np.ndarray, coverage: float) -> Iterator[int]:
        """Items of which a share of ``coverage`` or more lies in seeds that the text has as well."""
        known = np.concatenate([[0], np.cumsum(ids == 0)])
        if len(ids) < MIN_TILE:
            return
        code = np.unique(running_codes(ids, MIN_TILE)[known[MIN_TILE:] == known[:-MIN_TILE]])
        start, stop = np.searchsorted(self.code, code), np.searchsorted(self.code, code, "right")
        count = stop - start
        if not count.sum():
            return
        hit = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        order = np.lexsort([self.at[hit], self.item[hit]])
        item, at = self.item[hit][order], self.at[hit][order]
        step = np.where(np.diff(item, append=-1) == 0, np.diff(at, append=0), MIN_TILE)
        for k, covered in enumerate(np.bincount(item, np.minimum(step, MIN_TILE))):
            if covered and covered >= coverage * len(self.items[k]):
                yield k


def _shared_runs(text: np.ndarray, item: np.ndarray, free: list[np.ndarray], size: int) -> list[np.ndarray]:
    """Places in both of unmarked runs of ``size`` words that the other has too, with their codes."""
    places, codes = [], []
    for ids, unmarked in zip((text, item), free):
        marked = np.concatenate([[0], np.cumsum(~unmarked)])
        places.append(np.flatnonzero(marked[size:] == marked[:-size]))
        codes.append(running_codes(ids, size)[places[-1]])
    shared = [np.isin(codes[0], codes[1]), np.isin(codes[1], codes[0])]
    return [x[keep] for pair in (places, codes) for x, keep in zip(pair, shared)]


def tile(text: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Item words covered and number of tiles, marking the longest unmarked match first.  0 is no word of the item."""
    near = np.isin(running_codes(text, MIN_TILE), running_codes(item, MIN_TILE))
    held = np.zeros(len(text), bool)
    for k in range(MIN_TILE):
        held[k:k + len(near)] |= near
    keep = held | np.append(False, held[:-1])  # one word behind each part keeps the parts separate
    text, free = text[keep], [held[keep], np.ones(len(item), bool)]
    tiles, most = 0, min(len(text), len(item))
    while True:
        least = MIN_TILE - 1
        while least < most:  # a shared run has shared runs of every smaller size
            size = (least + most + 1) // 2
            if len(_shared_runs(text, item, free, size)[0]):
                least = size
            else:
                most = size - 1
        if most < MIN_TILE:
            return int((~free[1]).sum()), tiles
        at, item_at, code, item_code = _shared_runs(text, item, free, most)
        places: dict[int, list[int]] = {}
        for place, key in zip(item_at[::-1].tolist(), item_code[::-1].tolist()):
            places.setdefault(key, []).append(place)
        for place, key in zip(at.tolist(), code.tolist()):
            while places[key] and free[0][place:place + most].all():
                other = places[key].pop()
                if free[1][other:other + most].all():
                    free[0][place:place + most] = free[1][other:other + most] = False
                    tiles += 1


_indexes: dict[str, Benchmark] = {}


def _index(name: str, items) -> Benchmark:
    """This process's index of a shared block of the benchmark; only the last one is kept."""
    if name not in _indexes:
        _indexes.clear()
        _indexes[name] = Benchmark(items.value)
    return _indexes[name]


def _scan(name: str, items, coverage: float):
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bench = _index(name, items)
        for part in small_parts(parts):
            rows = []
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                found = words(text)
                ids = np.fromiter(map(bench.vocabulary.__getitem__, found), np.uint64, len(found))
                for k in bench.candidates(ids, coverage):
                    size = len(bench.items[k])
                    covered, tiles = tile(ids, bench.items[k])
                    if covered >= coverage * size:
                        rows.append((doc_id, bench.ids[k], size, covered, tiles, covered / size))
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [pa.int64()] * 5 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=[
                "doc_id", "item_id", "item_words", "covered_words", "tiles", "coverage"])
    return run


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6) -> DataFrame:
    """Pairs of a document and a benchmark item whose words it holds to a share of ``coverage`` or more.

    Takes ``docs(doc_id, text)`` and ``benchmark(item_id, text)``; other columns are ignored.  Returns ``doc_id,
    item_id, item_words, covered_words, tiles, coverage``.  Words are runs of letters, digits and underscores in
    lower case.  Null or empty texts and items of under MIN_TILE words match nothing; repeated items count once, and
    repeated documents are returned as often as they come.  The benchmark is held in blocks of bounded size, with
    one pass over the documents for each.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    found = None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        held = spark.sparkContext.broadcast([(r["item_id"], r["text"]) for r in block])
        part = docs.select("doc_id", "text").where("text is not null").mapInArrow(
            _scan(unique_name("block"), held, coverage), "doc_id long, item_id long, item_words long, covered_words long, tiles long, coverage double")
        found = part if found is None else found.unionByName(part)
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
