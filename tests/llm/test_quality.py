"""The byte network: its gradient, its view of whole texts, and held-out accuracy on texts made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import quality
from tessera.llm.quality import CHUNK, RUNS, Network

SCHEMA = "doc_id long, text string"


def made_up_texts(n, seed):
    """Invented words; every third text has a passage of signs somewhere."""
    rng = random.Random(seed)
    texts, labels = [], []
    for k in range(n):
        words = ["".join(rng.choice("aeinrst") for _ in range(rng.randrange(1, 8))) for _ in range(rng.randrange(20, 400))]
        if k % 3 == 0:
            at = rng.randrange(len(words))
            words[at:at + 15] = [w + "%%%" for w in words[at:at + 15]]
        texts.append(" ".join(words))
        labels.append(int(k % 3 != 0))
    return texts, labels


def test_chunks_show_every_run_of_bytes():
    for size in (0, 1, CHUNK - 1, CHUNK, CHUNK + 1, CHUNK + RUNS, 3000):
        text = bytes(random.Random(size).randrange(1, 256) for _ in range(size))
        data, count = quality.chunks([b"x", text])
        assert len(data) == count.sum() * CHUNK and count[0] == 1
        parts = [data[k:k + CHUNK].tobytes() for k in range(CHUNK, len(data), CHUNK)]
        assert all(any(text[k:k + quality.WIDTH] in p for p in parts) for k in range(max(1, size - quality.WIDTH + 1)))


def test_pair_tables_and_bytes_agree():
    network = Network()
    data, _ = quality.chunks([t.encode() for t in made_up_texts(5, 1)[0]])
    assert np.allclose(network.best(data, network.filters)[0], network.best(data, network.pair_tables())[0], atol=1e-4)


def test_slopes_match_differences(monkeypatch):
    network = Network()
    network.out[:] = np.linspace(-1, 1, len(network.out))
    texts, labels = [t.encode() for t in made_up_texts(6, 2)[0]], np.array([1, 0, 1, 0, 0, 1])

    def likelihood():
        chance = network.score(texts, network.filters)
        return np.mean(labels * np.log(chance) + (1 - labels) * np.log(1 - chance))

    for weights, slope in zip(network.weights, network.slopes(texts, labels)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before, found = weights[at], []
        for step in (-1e-2, 1e-2):
            weights[at] = before + step
            found.append(likelihood())
        weights[at] = before
        assert np.isclose((found[1] - found[0]) / 2e-2, slope[at], rtol=0.1, atol=1e-3)


def test_held_out_texts_get_their_label(spark):
    texts, labels = made_up_texts(600, 3)
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    marks = spark.createDataFrame([(k, y) for k, y in enumerate(labels)], "doc_id long, quality int")
    network = quality.fit_quality(docs, marks, F.col("doc_id") < 400)
    found = {r[0]: r[1] >= 0.5 for r in quality.score_quality(docs, network).collect()}
    assert np.mean([found[k] == labels[k] for k in range(400, 600)]) > 0.97


def test_odd_texts_and_labels(spark):
    rows = [(1, None), (2, ""), (3, "\0"), (None, "no id"), (5, "twice"), (5, "twice"), (6, "word " * 100_000)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as score", "1 as quality")
    none = spark.createDataFrame([], "doc_id long, quality int")
    bad = spark.createDataFrame([(1, 0), (None, 1), (2, None)], "doc_id long, quality int")
    for labels, good in ((none, True), (bad, False)):
        found = quality.score_quality(docs, quality.fit_quality(docs, labels, F.lit(True))).collect()
        assert len(found) == len(rows) and all(0 <= r["score"] <= 1 and (r["score"] >= 0.5) == good for r in found)
    assert quality.score_quality(docs.limit(0), Network()).count() == 0
