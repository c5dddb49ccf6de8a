import os

from pyspark.sql import functions as F

from tessera.sources import catalog
from tessera.sources.catalog import keyed_upsert
from tessera.sources.files import append_text, merge_text, read_appended_text


def test_merge_and_append_keep_order(spark, scratch):
    df = spark.createDataFrame([(i // 7, i % 7, f"line {i}") for i in range(100)], "f int, n int, value string")
    out = os.path.join(scratch, "merged")
    got = merge_text(df, ["f", "n"], out, files=3).orderBy("pos").collect()
    assert [r.value for r in got] == [f"line {i}" for i in range(100)]
    files = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    assert len(files) == 3
    text = []
    for p in files:
        with open(os.path.join(out, p)) as fh:
            text += fh.read().splitlines()
    assert text == [f"line {i}" for i in range(100)]
    app = os.path.join(scratch, "appended")
    append_text(df.where("f >= 8"), ["f", "n"], app, seq=0, files=2)
    append_text(df.where("f < 8"), ["f", "n"], app, seq=1, files=2)
    order = [r.value for r in read_appended_text(spark, app).orderBy("pos").collect()]
    expected = [f"line {i}" for i in range(56, 100)] + [f"line {i}" for i in range(56)]
    assert order == expected


def test_keyed_upsert_latest_wins_and_is_idempotent(spark):
    rows = [("u1", 1, 3.0, 10), ("u1", 1, 4.0, 20), ("u1", 1, None, 20), ("u2", 1, 1.0, 5), (None, 1, 5.0, 99)]
    df = spark.createDataFrame(rows, "user_id string, movie_id long, rating double, ts long")
    win = [F.col("ts"), F.col("rating").isNotNull(), F.col("rating")]
    once = keyed_upsert(None, df, ["user_id", "movie_id"], win)
    got = {(r.user_id, r.movie_id): (r.rating, r.ts) for r in once.collect()}
    assert got == {("u1", 1): (4.0, 20), ("u2", 1): (1.0, 5)}
    again = keyed_upsert(once, df, ["user_id", "movie_id"], win)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))
    split = keyed_upsert(keyed_upsert(None, df.where("ts >= 20"), ["user_id", "movie_id"], win),
                         df.where("ts < 20"), ["user_id", "movie_id"], win)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, once.collect()))


def test_files_without_line_breaks_in_values_are_split(spark, scratch):
    folder = os.path.join(scratch, "long")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("id,name\n" + "".join(f"{k},name {k}\n" for k in range(20_000)))
    name = catalog.create_delimited_table(spark, "testdb", "split_t", "id int, name string", folder, line_breaks=False)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        rows = spark.table(name)
        assert rows.rdd.getNumPartitions() > 3
        assert rows.count() == rows.distinct().count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_skip_two_header_lines_per_file(spark, scratch):
    from tessera.sources.files import skip_header_lines

    folder = os.path.join(scratch, "pipes")
    os.makedirs(folder)
    for name, body in {"a.txt": ["id|name", "-- header --", "1|x", "2|y"], "b.txt": ["id|name", "-- header --", "3|z"],
                       "c.txt": ["id|name"]}.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(body) + "\n")
    got = sorted(r.value for r in skip_header_lines(spark, folder, 2).collect())
    assert got == ["1|x", "2|y", "3|z"]
    assert sorted(r.value for r in skip_header_lines(spark, folder, 1).collect()) == \
        ["-- header --", "-- header --", "1|x", "2|y", "3|z"]


def test_merge_text_files_keeps_file_and_line_order(spark, scratch):
    from tessera.sources.files import merge_text_files

    folder = os.path.join(scratch, "shards")
    os.makedirs(folder)
    for i in range(4):
        with open(os.path.join(folder, f"part-{i}.txt"), "w") as fh:
            fh.write("\n".join(f"{i}-{j}" for j in range(25)) + "\n")
    out = os.path.join(scratch, "merged")
    got = [r.value for r in merge_text_files(spark, folder, out, files=2).orderBy("pos").collect()]
    assert got == [f"{i}-{j}" for i in range(4) for j in range(25)]
    written = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    assert len(written) == 2


def test_command_line_runner_lists_jobs():
    from tessera.__main__ import jobs

    registry = jobs()
    assert {"mutual_friends", "word_count", "station_pagerank", "income_decision_tree"} <= set(registry)
    assert "census_kmeans_model" not in registry and "friend_edges_with_report" not in registry
    assert "door_model" not in registry


def test_corpus_append_equals_merge_for_any_cut(spark, sf_small):
    import datetime as dt

    from tessera.plans import corpus

    merged = [r.value for r in corpus.corpus_merge(spark, sf_small).orderBy("pos").collect()]
    for cut in (dt.datetime(2000, 1, 1), dt.datetime(2026, 3, 4, 12, 0), dt.datetime(2100, 1, 1)):
        appended = [r.value for r in corpus.corpus_append(spark, sf_small, cut=cut).orderBy("pos").collect()]
        assert appended == merged


def test_one_merged_file_needs_no_sort_of_all_lines(spark, scratch):
    from tessera.operators.ordering import with_global_position
    from tessera.sources.files import in_runs

    lines = spark.range(0, 5000, 1, 8).selectExpr("(id * 7919) % 5000 AS n", "CAST((id * 7919) % 5000 AS STRING) AS value")
    placed = with_global_position(lines, ["n"], partitions=7)
    assert "Sort [pos" in in_runs(placed, 2)._jdf.queryExecution().executedPlan().toString()
    assert "Sort [pos" not in in_runs(placed, 1)._jdf.queryExecution().executedPlan().toString()
    merge_text(lines, ["n"], f"{scratch}/one")
    (name,) = [f for f in os.listdir(f"{scratch}/one") if f.startswith("part-")]
    with open(f"{scratch}/one/{name}") as f:
        assert f.read().split() == [str(n) for n in range(5000)]
