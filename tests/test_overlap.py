from collections import Counter, defaultdict
from itertools import permutations

from tessera.operators import overlap
from tessera.operators.overlap import most_in_common


def _expected(rows, k, barred=()):
    by_value = defaultdict(list)
    for item, value in rows:
        by_value[value].append(item)
    counts = Counter(p for items in by_value.values() for p in permutations(items, 2) if p not in barred)
    best = defaultdict(list)
    for (item, other), n in sorted(counts.items(), key=lambda x: (x[0][0], -x[1], x[0][1])):
        if len(best[item]) < k:
            best[item].append((item, len(best[item]) + 1, other, n))
    return sorted(r for rows in best.values() for r in rows)


def test_more_pairs_are_counted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(overlap, "_PIECE", 7)
    # One value has every item, others have a few.
    rows = [(i, "all") for i in range(60)] + [(i, f"v{i % 11}") for i in range(60)]
    barred = {(1, 2), (2, 1), (5, 16)}
    df = spark.createDataFrame(rows, "item bigint, value string")
    found = most_in_common(df, "item", "value", 3, spark.createDataFrame(list(barred), "item bigint, other bigint"),
                           pairs_per_task=100)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 3, barred)
    assert found.rdd.getNumPartitions() >= 60 * 60 / 100


def test_nothing_in_common(spark):
    assert most_in_common(spark.createDataFrame([], "item bigint, value string"), "item", "value", 3).count() == 0
    assert most_in_common(spark.createDataFrame([(1, "a"), (2, "b")], "item bigint, value string"), "item", "value", 3).count() == 0
