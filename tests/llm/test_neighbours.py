"""Recall of the permutation index against brute force, also when vectors differ in length."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import neighbours


@pytest.mark.parametrize("spread", [0.0, 0.5, 1.0])
def test_recall_with_vectors_of_unequal_length(spark, spread):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4_000, 32))
    vectors *= (np.exp(spread * rng.normal(size=4_000)) / np.linalg.norm(vectors, axis=1))[:, None]
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 40 == 0).toPandas()
    hits = []
    for query, rows in found.groupby("query_id"):
        score = vectors @ vectors[query]
        assert np.allclose(rows["score"], score[rows["vec_id"]]) and len(rows) == 20
        score[query] = -np.inf
        hits.append(len(set(np.argsort(-score)[:20]) & set(rows["vec_id"])) / 20)
    assert len(hits) == 100 and np.mean(hits) >= 0.9
