import random

from pyspark.sql import functions as F

from tessera.operators import ordering


def test_global_position_matches_sorting(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 50), i) for i in range(2000)] + [(None, 5000), (7, 1)]
    df = spark.createDataFrame(rows, "k int, id int").repartition(5)
    got = ordering.with_global_position(df, [F.col("k").asc_nulls_first(), "id"], partitions=7).collect()
    got = sorted(got, key=lambda r: r.pos)
    assert [r.pos for r in got] == list(range(1, len(rows) + 1))
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    assert [(r.k, r.id) for r in got] == want


def test_global_position_empty(spark):
    df = spark.createDataFrame([], "k int")
    assert ordering.with_global_position(df, ["k"]).count() == 0


def test_top_k_and_head_tail(spark):
    df = spark.createDataFrame([(i, f"v{i}") for i in range(10)], "k int, v string")
    top = ordering.top_k(df, [F.col("k").desc()], 3).collect()
    assert [(r["rank"], r.k) for r in top] == [(1, 9), (2, 8), (3, 7)]
    ends = {(r.side, r.pos): r.k for r in ordering.head_tail(df, ["k"], 2).collect()}
    assert ends == {("head", 1): 0, ("head", 2): 1, ("tail", 1): 9, ("tail", 2): 8}
    small = {(r.side, r.pos) for r in ordering.head_tail(df.limit(1), ["k"], 5).collect()}
    assert small == {("head", 1), ("tail", 1)}


def test_nth_row_past_end(spark):
    df = spark.createDataFrame([(i,) for i in range(5)], "k int")
    assert ordering.nth_row(df, ["k"], 3).first().k == 2
    assert ordering.nth_row(df, ["k"], 13).count() == 0


def test_partition_layouts(spark):
    rows = [(n, y) for n in ("a", "b", "c ") for y in (2001, None, 1999, 2000)]
    df = spark.createDataFrame(rows, "name string, year int")

    def parts(d):
        return d.withColumn("p", F.spark_partition_id()).collect()

    for r in [ordering.distribute_by(df, ["name"], 4), ordering.cluster_by(df, ["name"], ["year"], 4)]:
        seen = {}
        for row in parts(r):
            assert seen.setdefault(row.name, row.p) == row.p
    clustered = parts(ordering.cluster_by(df, ["name"], ["year"], 4))
    by_part = {}
    for row in clustered:
        by_part.setdefault(row.p, []).append((row.name, -1 if row.year is None else row.year))
    assert all(v == sorted(v) for v in by_part.values())
    sorted_within = parts(ordering.sort_within(df.repartition(3), [F.col("year").asc_nulls_first()]))
    by_part = {}
    for row in sorted_within:
        by_part.setdefault(row.p, []).append(-1 if row.year is None else row.year)
    assert all(v == sorted(v) for v in by_part.values())


def test_previous_value_is_handed_over_segments(spark):
    rows = [("hot", k // 7, k, None if k % 5 == 0 else k) for k in range(60)] + [(None, 1, 1, 9), (None, 3, 2, 8), ("one", 4, 0, 7)]
    df = spark.createDataFrame(rows, "key string, part int, at int, v int")
    found = {(r["key"], r["at"]): r["previous"] for r in ordering.with_previous(df, "key", "part", ["at"], "v").collect()}
    want, before = {}, {}
    for key, _, at, v in rows:
        want[key, at] = before.get(key)
        before[key] = v
    assert found == want


