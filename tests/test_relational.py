from pyspark.sql import functions as F

from tessera.operators import relational
from tessera.sources.parsing import parse_adjacency_lines, parse_matrix_lines, parse_records, split_array_field


def test_secondary_sort_golden(spark):
    rows = [(2000, 12, 4, 10), (2000, 11, 1, 20), (2000, 12, 2, -20), (2000, 11, 7, 30), (2000, 11, 24, -40)]
    df = spark.createDataFrame(rows, "year int, month int, day int, value int")
    keyed = df.select(F.concat(F.col("year").cast("string"), F.lit("-"), F.col("month").cast("string")).alias("k"),
                      "value")
    got = {r.k: list(r["values"]) for r in relational.secondary_sort(keyed, ["k"], "value").collect()}
    assert got == {"2000-12": [-20, 10], "2000-11": [-40, 20, 30]}
    rows_form = relational.secondary_sort_rows(keyed, ["k"], "value").withColumn("p", F.spark_partition_id())
    seen = {}
    for r in rows_form.collect():
        assert seen.setdefault(r.k, r.p) == r.p


def test_group_intersect_and_concat(spark):
    df = spark.createDataFrame([("u", [1, 2, 3]), ("u", [2, 3, 3]), ("u", [3, 2]), ("v", [5]), ("w", [])],
                               "k string, a array<int>")
    got = {r.k: list(r.common) for r in relational.group_intersect(df, ["k"], "a").collect()}
    assert got == {"u": [2, 3], "v": [5], "w": []}
    names = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (2, "z")], "r int, n string")
    joined = {r.r: r.joined for r in relational.group_concat(names, ["r"], "n").collect()}
    assert joined == {1: "a,b,b", 2: "z"}


def test_counts_and_correlation(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "x")], "a int, b string")
    r = relational.row_counts(df).first()
    assert (r.n_rows, r.n_distinct) == (4, 3)
    dup = relational.duplicate_rows(df).collect()
    assert [(x.a, x.b, x.n) for x in dup] == [(1, None, 2)]
    pts = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.5), (None, 1.0)], "x double, y double")
    c = relational.correlation(pts, "x", "y").first()
    assert 0.99 < c.pearson <= 1.0
    flat = relational.correlation(spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double"), "x", "y")
    assert flat.first().pearson is None


def test_joins_and_recode(spark):
    left = spark.createDataFrame([("1", "a"), ("x", "b"), ("02", "c")], "k string, v string")
    right = spark.createDataFrame([(1, "one"), (2, "two")], "id int, name string")
    got = sorted((r.v, r.name) for r in relational.join_inner(left, right, "k", "id", "int").collect())
    assert got == [("a", "one"), ("c", "two")]
    df = spark.createDataFrame([(1, "N", 30), (2, "Y", 30), (3, "Y", 30), (4, "N", 40)], "id int, b string, age int")
    pairs = relational.join_subsets(df, F.col("b") == "N", F.col("b") == "Y", "age", ["id", "age"])
    assert sorted((r.a_id, r.b_id) for r in pairs.collect()) == [(1, 2), (1, 3)]
    coded = df.select(relational.recode("b", {"N": 0, "Y": 1}).alias("c")).collect()
    assert [r.c for r in coded] == [0, 1, 1, 0]


def test_parsers(spark):
    lines = spark.createDataFrame([("1|Ann|2.5",), ("2|Bo|x",), ("3",), ("4|Cy|1",)], "value string")
    recs = parse_records(lines, "\\|", [("id", "int"), ("name", "string"), ("score", "double")])
    assert sorted(map(tuple, recs.collect())) == [(1, "Ann", 2.5), (4, "Cy", 1.0)]
    arrows = spark.createDataFrame([("1 -> 2 3",), ("2 ->  1",), ("junk",), ("3 -> ",)], "value string")
    adj = {r.user_id: r.friends for r in parse_adjacency_lines(arrows, "->").collect()}
    assert adj == {1: "2 3", 2: "1", 3: ""}
    plain = spark.createDataFrame([("1 2 3",), (" 4  5 ",)], "value string")
    assert {r.user_id: r.friends for r in parse_adjacency_lines(plain).collect()} == {1: "2 3", 4: "5"}
    mat = spark.createDataFrame([("M,0,1,2,extra",), ("N,1,2,3.5",), ("bad",)], "value string")
    assert [(r.tag, r.row_idx, r.col_idx, r.value) for r in parse_matrix_lines(mat).orderBy("entry_no").collect()] == \
        [("M", 0, 1, 2.0), ("N", 1, 2, 3.5)]
    shuffled = spark.createDataFrame([("M,0,0,9", "b", 0), ("M,0,0,7", "a", 1), ("M,0,0,5", "a", 0)], "value string, f string, k int")
    assert [r.value for r in parse_matrix_lines(shuffled, order=["f", "k"]).orderBy("entry_no").collect()] == [5, 7, 9]
    genres = spark.createDataFrame([("Action|Drama",), (None,), ("(no genres listed)",)], "g string")
    assert [r.g for r in split_array_field(genres, "g", "|").collect()] == [["Action", "Drama"], None,
                                                                            ["(no genres listed)"]]
