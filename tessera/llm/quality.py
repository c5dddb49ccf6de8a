"""How good a text is, by a small convolutional network over its bytes, in NumPy.

A text is read in chunks that overlap by the width of a filter, so that every run of ``WIDTH`` bytes is seen once, at
any length of text.  Each filter scores all runs of a chunk and keeps its best.  A layer of hidden units judges the
chunk by which patterns it holds and which it lacks: junk signs are a pattern, and text that repeats itself has few.
The strongest response of each unit over all chunks gives one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.texts import raw
from tessera.sources.tables import read_table

#: Texts of low quality that the network is fitted on, with twice as many others, and the longest text among them.
SAMPLE, SAMPLE_CHARS = 600, 20_000
#: Bytes that a filter spans, bytes in a chunk, and runs of WIDTH bytes in it.
WIDTH, CHUNK = 6, 256
RUNS = CHUNK - WIDTH + 1
FILTERS, UNITS = 16, 16
PASSES, TEXTS_A_STEP = 16, 32
#: Chunks scored at a time; keeps the responses in the processor's cache.
BLOCK = 32
#: Bytes of text that a task scores at once; a longer text is scored by itself.
BATCH_BYTES = 1 << 20


def chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all chunks in a row, and how many each text has; at least one, filled up with zeros.

    The last chunk of a longer text ends where the text does.
    """
    parts, count = [], []
    for text in texts:
        ends = [*range(CHUNK, len(text), RUNS), max(CHUNK, len(text))]
        parts += [text[end - CHUNK:end].replace(b"\0", b"\1").ljust(CHUNK, b"\0") for end in ends]
        count.append(len(ends))
    return np.frombuffer(b"".join(parts), np.uint8), np.array(count, np.int64)


class Network:
    """Filters are tables: what each byte adds at each of WIDTH places."""

    def __init__(self):
        rng = np.random.default_rng(0)
        self.filters = rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.filters[:, 0] = 0
        self.shift = np.zeros(FILTERS, np.float32)
        self.hidden = rng.normal(0, FILTERS**-0.5, (FILTERS + 1, UNITS)).astype(np.float32)
        self.level = np.zeros(UNITS, np.float32)
        self.out = np.zeros(UNITS, np.float32)
        self.bias = np.zeros(1, np.float32)

    def pair_tables(self) -> np.ndarray:
        """The filters as tables of byte pairs, which take half the look-ups."""
        return np.stack([(self.filters[k][None] + self.filters[k + 1][:, None]).reshape(1 << 16, FILTERS)
                         for k in range(0, WIDTH, 2)])

    def best(self, data: np.ndarray, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's best response in each chunk, and where it is; ``tables`` are of bytes or of byte pairs."""
        span = WIDTH // len(tables)
        total = len(data) // CHUNK
        found, spots = np.empty((total, FILTERS), np.float32), np.empty((total, FILTERS), np.int64)
        for c in range(0, total, BLOCK):
            part = data[c * CHUNK:(c + BLOCK) * CHUNK]
            code = np.append(part, np.zeros(WIDTH, np.uint8)).astype(np.intp)
            if span == 2:
                code[:-1] += code[1:] << 8
            score = tables[0].take(code[:len(part)], axis=0)
            for k in range(1, len(tables)):
                score += tables[k].take(code[span * k:span * k + len(part)], axis=0)
            score[part == 0] = -1e9  # runs that begin behind the text
            score = score.reshape(-1, CHUNK, FILTERS)[:, :RUNS]
            best = score.argmax(axis=1, keepdims=True)
            spots[c:c + BLOCK] = best[:, 0]
            found[c:c + BLOCK] = np.take_along_axis(score, best, axis=1)[:, 0]
        return found, spots

    def judge(self, data: np.ndarray, found: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
        """The probability of each text, after the activations of filters, units and texts."""
        full = (data.reshape(-1, CHUNK) > 0).mean(axis=1, dtype=np.float32)
        seen = np.column_stack([np.maximum(found + self.shift, 0), full])
        units = np.maximum(seen @ self.hidden + self.level, 0)
        strongest = np.maximum.reduceat(units, np.cumsum(count) - count)
        chance = 1 / (1 + np.exp(-np.clip(strongest @ self.out + self.bias, -30, 30)))
        return seen, units, strongest, chance

    def score(self, texts: list[bytes], tables: np.ndarray) -> np.ndarray:
        data, count = chunks(texts)
        return self.judge(data, self.best(data, tables)[0], count)[-1]

    def slopes(self, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
        """The gradient of the log-likelihood for each array of weights, in the order of ``weights``."""
        data, count = chunks(texts)
        found, spots = self.best(data, self.filters)
        seen, units, strongest, chance = self.judge(data, found, count)
        miss = ((labels - chance) / len(texts)).astype(np.float32)
        owner = np.repeat(np.arange(len(texts)), count)
        chosen = (units == strongest[owner]) & (units > 0)
        to_units = np.where(chosen, miss[owner, None] * self.out, 0)
        to_seen = ((to_units @ self.hidden.T) * (seen > 0))[:, :FILTERS]
        at = spots + (np.arange(len(found)) * CHUNK)[:, None]
        cell = np.arange(FILTERS)
        filters = [np.bincount((data[at + k].astype(np.int64) * FILTERS + cell).ravel(), to_seen.ravel(), 256 * FILTERS)
                   for k in range(WIDTH)]
        filters = np.stack(filters).reshape(self.filters.shape)
        filters[:, 0] = 0
        return [filters, to_seen.sum(axis=0), seen.T @ to_units, to_units.sum(axis=0), strongest.T @ miss, miss.sum(keepdims=True)]

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.filters, self.shift, self.hidden, self.level, self.out, self.bias]

    def fit(self, texts: list[bytes], labels: np.ndarray) -> Network:
        """Adam's method over small steps."""
        rng = np.random.default_rng(1)
        self.out[:] = rng.normal(0, 0.3, UNITS)
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        step, steps = 0, PASSES * -(-len(texts) // TEXTS_A_STEP)
        for _ in range(PASSES):
            order = rng.permutation(len(texts))
            for k in range(0, len(order), TEXTS_A_STEP):
                part = order[k:k + TEXTS_A_STEP]
                step += 1
                rate = 0.01 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                for w, g, m, v in zip(self.weights, self.slopes([texts[i] for i in part], labels[part]), first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w += rate * m / (np.sqrt(v) + 1e-8) - 1e-5 * w
        return self


def _score(shared):
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network: Network = shared.value
        tables = network.pair_tables()
        for part in parts:
            texts = [t or b"" for t in raw(part["text"])]
            size = np.cumsum([len(t) for t in texts])
            found = []
            while len(found) < len(texts):
                at = len(found)
                limit = BATCH_BYTES + (size[at - 1] if at else 0)
                found += network.score(texts[at:max(at + 1, int(np.searchsorted(size, limit, "right")))], tables).tolist()
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, pa.float64())], names=["doc_id", "score"])
    return run


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column) -> Network:
    """A network that tells ``quality`` 1 from 0, from the rows of ``labels(doc_id, quality)`` that ``learn`` holds for.

    Their texts in ``docs(doc_id, text)`` are picked by a hash of the id; null counts as empty.  With one label only,
    every text gets that label, and without any label 1.
    """
    rows = labels.where(learn & F.col("doc_id").isNotNull()).select("doc_id", "quality").distinct()
    by_hash = [F.xxhash64("doc_id"), "doc_id"]
    picked = (rows.where("quality = 0").orderBy(*by_hash).limit(SAMPLE)
              .unionByName(rows.where("quality = 1").orderBy(*by_hash).limit(2 * SAMPLE)))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= SAMPLE_CHARS)
    found = sorted(map(tuple, texts.join(F.broadcast(picked), "doc_id").select("doc_id", "quality", "text").collect()))
    quality = np.array([r[1] for r in found], np.float32)
    network = Network()
    if len(set(quality.tolist())) < 2:
        network.bias[:] = -5 if len(quality) and not quality[0] else 5
        return network
    return network.fit([r[2].encode() for r in found], quality)


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id, score`` for each row of ``docs(doc_id, text)``: how likely the text is good.

    Null texts count as empty, and an empty text gets a score like any other.  Repeated rows are kept, and other
    columns ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    return docs.select("doc_id", "text").mapInArrow(_score(shared), "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is, learned from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = score_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels"), ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
