from tessera.functions.text import plain_decimal, tokenize
from tessera.operators import text
from tessera.operators.text import date_part_count


def _df(spark, lines):
    return spark.createDataFrame([(v,) for v in lines], "value string")


def test_word_count_golden(spark):
    lines = ["bears eat grass", "cows eat grass", "pandas eat bamboo also", "bears donot eat cows bamboo"]
    got = {r.word: r["count"] for r in text.word_count(_df(spark, lines)).collect()}
    assert got == {"also": 1, "bamboo": 2, "bears": 2, "cows": 2, "donot": 1, "eat": 4, "grass": 2, "pandas": 1}


def test_whitespace_keeps_case_and_punctuation(spark):
    df = _df(spark, ["Tike tike  tike,", "\t tike\r\n", "", None, "   "])
    got = {r.word: r["count"] for r in text.word_count(df).collect()}
    assert got == {"Tike": 1, "tike": 2, "tike,": 1}
    assert text.vocabulary_size(df).first().n_words == 3


def test_nonword_split_and_order(spark):
    df = _df(spark, ["bør b_a9", "Zed, alpha!", "_x"])
    rows = text.word_count_sorted(df).collect()
    assert [(r.pos, r.word, r["count"]) for r in rows] == [
        (1, "Zed", 1), (2, "_x", 1), (3, "alpha", 1), (4, "b", 1), (5, "b_a9", 1), (6, "r", 1)]


def test_prefix_ignores_case_in_test_only(spark):
    df = _df(spark, ["And and apple Banana", "AND ant"])
    got = {r.word: r["count"] for r in text.word_count_prefix(df, "A").collect()}
    assert got == {"And": 1, "and": 1, "apple": 1, "AND": 1, "ant": 1}


def test_space_tokens_keep_empties(spark):
    df = _df(spark, ["  a b", "", "c  "])
    toks = [r.t for r in df.select(tokenize("value", "space").alias("t")).collect()]
    assert toks == [["", "", "a", "b"], [""], ["c", "", ""]]


def test_words_by_length(spark):
    df = spark.createDataFrame([("f", "bb a  cc a"), ("g", "x")], "source_file string, value string")
    got = {(r.source_file, r.length): r.words for r in text.words_by_length(df, ["source_file"]).collect()}
    assert got == {("f", 2): "bb,cc", ("f", 1): "a,a", ("f", 0): "", ("g", 1): "x"}


def test_date_parts_share_tokens(spark):
    df = spark.createDataFrame([("2014-08-08 10:00:00",), ("2014-08-31",), (None,), ("2014--1",)], "Timestamp string")
    got = {r.token: r.n for r in date_part_count(df, "Timestamp").collect()}
    assert got == {"2014": 3, "08": 3, "31": 1, "": 1, "1": 1}


def test_decimals_are_never_in_scientific_notation(spark):
    numbers = [0.00012, -1.5e-7, 37.7, -122.4194, 0.0, 12345678.0, None]
    got = spark.createDataFrame([(x,) for x in numbers], "x double").select(plain_decimal("x").alias("t")).collect()
    assert [r.t for r in got] == ["0.00012", "-0.00000015", "37.7", "-122.4194", "0.0", "12345678.0", None]
