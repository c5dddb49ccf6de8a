"""The language of every word, by a linear-chain conditional random field, and of every document from its words.

A word is described by its letter pairs and triples, with marks at both ends so that prefixes and suffixes count as
such, and by itself as a lexicon entry.  Learned weights turn that into a score per language, and learned transitions
tie neighbouring words together.  Forward-backward gives each word's distribution over languages, in text that
switches between them as well.  A document is in the language that most of its words are in.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.texts import TABLE_LIMIT, mix, small_parts
from tessera.sources.tables import read_table

#: Labelled documents per language that the weights are fitted on, and the longest text among them.
SAMPLE, SAMPLE_CHARS = 200, 50_000
#: Words in one chain; a long text is many chains.
CHAIN = 64
#: Words that stay together when training chains are mixed from several languages.
RUN = 16
FEATURES = 1 << 17
PASSES = 40
#: A word tells languages apart if one is so many times as likely as another.
CLEAR = 2

_WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> list[str]:
    """Runs of letters, in lower case.

    The pattern also finds numbers such as a half sign or Roman numerals; without a letter they are no words.
    """
    return [w for w in _WORD.findall((text or "").lower()) if w.isalpha() or any(map(str.isalpha, w))]


def features(found: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words in a row, and where each word's begin."""
    letters = np.frombuffer(("\n" + "\n".join(found) + "\n").encode("utf-32-le"), "<u4").astype(np.uint64)
    edge = np.flatnonzero(letters == 10)
    size, shift = np.diff(edge), np.uint64(21)
    pair = letters[:-1] << shift | letters[1:]
    triple = np.append(pair[:-1] << shift | letters[2:], np.uint64(0))
    place = np.arange(len(pair)) - np.repeat(edge[:-1], size)
    word = np.add.reduceat(mix(letters[:-1] | place.astype(np.uint64) << shift), edge[:-1])
    triple[edge[1:] - 1] = word  # the triple that would reach into the next word
    both = np.stack([mix(pair), mix(triple + np.uint64(1))], axis=1).ravel()
    return (both % np.uint64(FEATURES)).astype(np.int64), 2 * edge[:-1]


def forward_backward(score: np.ndarray, length: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's distribution over labels, and the expected number of moves between labels.

    ``score`` has a row of positive label scores for each place of each chain, ``length`` the words of each chain,
    and ``moves`` positive scores of going from one label to the next.
    """
    chains, places, labels = score.shape
    ahead, back = np.empty_like(score), np.ones_like(score)
    ahead[:, 0] = score[:, 0] / score[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, places):
        step = ahead[:, t - 1] @ moves * score[:, t]
        ahead[:, t] = step / step.sum(axis=1, keepdims=True)
    expected = np.zeros_like(moves)
    for t in range(places - 2, -1, -1):
        here = (length > t + 1)[:, None]
        onward = score[:, t + 1] * back[:, t + 1]
        step = onward @ moves.T
        back[:, t] = np.where(here, step / step.sum(axis=1, keepdims=True), 1)
        total = (ahead[:, t] * step).sum(axis=1, keepdims=True)
        expected += (ahead[:, t] / total * here).T @ onward * moves
    both = ahead * back
    return both / both.sum(axis=2, keepdims=True), expected


def _scores(emission: np.ndarray) -> np.ndarray:
    return np.exp(emission - emission.max(axis=-1, keepdims=True)) + 1e-12


class Model:
    def __init__(self, labels: list[str]):
        self.labels = labels
        self.weights = np.zeros((FEATURES, len(labels)), np.float32)
        self.moves = np.zeros((len(labels), len(labels)))

    @property
    def learned(self) -> bool:
        """Whether the model can tell languages apart; it can't with fewer than two, or without a labelled word."""
        return bool(self.weights.any())

    def emissions(self, found: list[str]) -> np.ndarray:
        feature, start = features(found)
        return np.add.reduceat(self.weights[feature], start, axis=0)

    def fit(self, texts: list[list[str]], label: list[int]) -> Model:
        """Gradient ascent on the likelihood of chains, some mixed from runs of different texts."""
        rng, L = np.random.default_rng(0), len(self.labels)
        runs = [(t[k:k + RUN], y) for t, y in zip(texts, label) for k in range(0, len(t), RUN)]
        if not runs:
            return self
        mixed = rng.permutation(len(runs))[:len(runs) // 8]
        order = np.arange(len(runs))
        order[np.sort(mixed)] = mixed
        vocabulary: dict[str, int] = {}
        token = np.array([vocabulary.setdefault(w, len(vocabulary)) for k in order for w in runs[k][0]])
        gold = np.repeat([runs[k][1] for k in order], [len(runs[k][0]) for k in order])
        width = min(CHAIN, len(token))
        rest = -len(token) % width  # places that the last chain leaves empty
        inside = np.pad(np.ones(len(token), bool), (0, rest)).reshape(-1, width)
        token, gold = np.pad(token, (0, rest)).reshape(-1, width), np.pad(gold, (0, rest)).reshape(-1, width)
        target = np.eye(L)[gold]
        wanted = np.zeros((L, L))
        np.add.at(wanted, (gold[:, :-1][inside[:, 1:]], gold[:, 1:][inside[:, 1:]]), 1)
        feature, start = features(list(vocabulary))
        per_word = np.diff([*start, len(feature)])
        squares, move_squares = np.full((FEATURES, L), 1e-6, np.float32), np.full((L, L), 1e-6)
        for _ in range(PASSES):
            emission = np.add.reduceat(self.weights[feature], start, axis=0)
            chance, moved = forward_backward(_scores(emission[token]), inside.sum(axis=1), np.exp(self.moves))
            miss = ((target - chance) * inside[:, :, None]).reshape(-1, L)
            for y in range(L):
                by_word = np.bincount(token.ravel(), miss[:, y], len(vocabulary))
                slope = np.bincount(feature, np.repeat(by_word, per_word), FEATURES) - 0.1 * self.weights[:, y]
                squares[:, y] += slope**2
                self.weights[:, y] += 0.2 * slope / np.sqrt(squares[:, y])
            slope = wanted - moved - 0.1 * self.moves
            move_squares += slope**2
            self.moves += 0.2 * slope / np.sqrt(move_squares)
        return self


class _Words(dict):
    """Numbers of the words met so far in a process; new ones wait for their scores."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


def _label(shared):
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        moves, L = np.exp(model.moves), len(model.labels)
        known, scores = _Words(), np.empty((0, L))
        for part in small_parts(parts, 2_000):
            shares = np.zeros((len(part), L))
            counts, clear = np.zeros(len(part), np.int64), np.zeros(len(part))
            texts = part["text"]
            for at in range(0, len(part), 256):
                if len(known) > TABLE_LIMIT:
                    known, scores = _Words(), np.empty((0, L))
                token = []
                for k in range(at, min(at + 256, len(part))):
                    found = words(texts[k].as_py())
                    counts[k] = len(found)
                    token.append(np.fromiter(map(known.__getitem__, found), np.int64, len(found)))
                if known.new:
                    scores = np.concatenate([scores, _scores(model.emissions(known.new))])
                    known.new = []
                n = counts[at:at + 256]
                chains = -(-n // CHAIN)
                if not chains.sum():
                    continue
                owner = np.repeat(np.arange(len(n)), chains)
                nth = np.arange(len(owner)) - np.repeat(np.cumsum(chains) - chains, chains)
                length = np.minimum(CHAIN, n[owner] - nth * CHAIN)
                first = (np.cumsum(n) - n)[owner] + nth * CHAIN
                flat = np.concatenate(token)
                for c in range(0, len(owner), 2048):
                    span = slice(c, c + 2048)
                    place = np.arange(length[span].max())
                    inside = place < length[span][:, None]
                    spot = np.where(inside, first[span][:, None] + place, 0)
                    chance, _ = forward_backward(scores[flat[spot]], length[span], moves)
                    np.add.at(shares, at + owner[span], (chance * inside[:, :, None]).sum(axis=1))
                    if L > 1:
                        apart = chance.max(axis=2) >= CLEAR * chance.min(axis=2)
                        np.add.at(clear, at + owner[span], (apart & inside).sum(axis=1))
            best = shares.argmax(axis=1) if L else counts
            some = (counts > 0) & (L > 0)
            score = np.where(some, shares.max(axis=1, initial=0) / np.maximum(counts, 1), 0)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([model.labels[b] if s else "und" for b, s in zip(best, some)], pa.string()),
                 pa.array(np.clip(score, 0, 1)), pa.array(clear / np.maximum(counts, 1))],
                names=["doc_id", "lang_pred", "score", "clear"])
    return run


def fit_languages(docs: DataFrame, learn: Column) -> Model:
    """A model of the ``lang`` values in the rows of ``docs(doc_id, text, lang)`` that ``learn`` holds for.

    It is fitted on up to SAMPLE documents of each language with at most SAMPLE_CHARS characters, picked by a hash
    of their ids.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = docs.where(learn & F.col("lang").isNotNull() & (F.length("text") <= SAMPLE_CHARS))
    picked = rows.select("doc_id", "lang").withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= SAMPLE)
    rows = rows.select("doc_id", "lang", "text").join(F.broadcast(picked.select("doc_id", "lang")), ["doc_id", "lang"])
    rows = sorted((r["lang"], r["doc_id"], r["text"]) for r in rows.collect())
    labels = sorted({r[0] for r in rows})
    return Model(labels).fit([words(r[2]) for r in rows], [labels.index(r[0]) for r in rows])


def predict_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score, clear`` for each row of ``docs(doc_id, text)``, from the text alone.

    ``score`` is the share of words in that language.  A text that is null or has no letter is ``und`` with score 0,
    as is every text if the model has no language.  ``clear`` is the share of words that tell languages apart,
    those common to some of them included; words unlike all of them don't, however many there are.  It is 0 if the model could not learn to tell languages apart.  Other
    columns are ignored and repeated rows kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(_label(shared), "doc_id long, lang_pred string, score double, clear double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = predict_languages(docs, fit_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
