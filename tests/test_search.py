from pyspark.sql import functions as F

from tessera.functions.text import wildcard_to_like
from tessera.functions.udfs import register_name_functions
from tessera.operators import search


def _ids(df, pred):
    return sorted(r.id for r in df.where(pred).collect())


def test_proximity_needs_slop(spark):
    df = spark.createDataFrame([(1, "A Song of Ice and Fire"), (2, "fire song"), (3, None), (4, "song")],
                               "id int, t string")
    assert _ids(df, search.search_proximity("t", ["song", "fire"], 3)) == [1, 2]
    assert _ids(df, search.search_proximity("t", ["song", "fire"], 2)) == [2]
    assert _ids(df, search.search_proximity("t", ["song", "song"], 5)) == []


def test_proximity_of_three_terms_in_any_order(spark):
    df = spark.createDataFrame([(1, "a b c"), (2, "c b a"), (3, "a x x b x c"), (4, "b c"), (5, "a " * 3000 + "b c")],
                               "id int, t string")
    assert _ids(df, search.search_proximity("t", ["a", "b", "c"], 0)) == [1, 5]
    assert _ids(df, search.search_proximity("t", ["a", "b", "c"], 3)) == [1, 3, 5]
    assert _ids(df, search.search_proximity("t", ["A", "B", "C"], 4)) == [1, 2, 3, 5]


def test_word_wildcard_matches_whole_words(spark):
    df = spark.createDataFrame([(1, "Kesel Moro"), (2, "Moro KESEL"), (3, "Selmo Moro"), (4, None), (5, "x_sel")],
                               "id int, name string")
    assert _ids(df, search.search_word_wildcard("name", "*Sel")) == [1, 2, 5]
    assert _ids(df, search.search_word_wildcard("name", "m?ro")) == [1, 2, 3]


def test_term_exact_wildcard_range(spark):
    df = spark.createDataFrame([(1, "Sel, tike", "3.0", "A Customer"), (2, "selx", "4.0", "a customer"),
                                (3, None, "30", None), (4, "x%y", "2.5", "Maria")],
                               "id int, t string, overall string, name string")
    assert _ids(df, search.search_term("t", "SEL")) == [1]
    assert _ids(df, search.search_exact("name", "A Customer")) == [1]
    assert _ids(df, search.search_wildcard("t", "*tike")) == [1]
    assert _ids(df, search.search_wildcard("t", "x%?")) == [4]
    assert _ids(df, search.search_wildcard("t", "x_y")) == []
    assert _ids(df, search.search_range("overall", "3", "4", numeric=False)) == [1, 3]
    assert _ids(df, search.search_range("overall", 3, None)) == [1, 2, 3]
    assert _ids(df, search.search_range("overall", 3, 4) & search.search_wildcard("name", "*a")) == []
    assert wildcard_to_like("a*b?c%") == "a%b_c\\%"


def test_fuzzy_edits(spark):
    df = spark.createDataFrame([(1, "Kalo"), (2, "Kal"), (3, "Kaol"), (4, "Kxlyo"), (5, "kalo"), (6, "Ka")],
                               "id int, name string")
    assert search.allowed_edits("Kalo", 0.5) == 2
    assert _ids(df, search.search_fuzzy("name", "Kalo", 0.5)) == [1, 2, 3, 4, 5, 6]
    assert _ids(df, search.search_fuzzy("name", "Kalo", 0.8)) == [1]


def test_name_functions_and_prefix(spark):
    register_name_functions(spark)
    register_name_functions(spark)
    df = spark.createDataFrame([(1, "joe smith"), (2, "Ann Jones"), (3, None), (4, "Bo")], "id int, name string")
    assert _ids(df, search.name_part_prefix("name", "J")) == [1, 2]
    rows = df.select("id", F.expr("display_name(name)").alias("d"), F.expr("name_length(name)").alias("n")).collect()
    assert {r.id: (r.d, r.n) for r in rows} == {1: ("Joe smith", 9), 2: ("Ann Jones", 9), 3: (None, None),
                                                 4: ("Bo", 2)}


def test_vectorized_function_sees_nulls(spark):
    from tessera.functions.udfs import register_vectorized_function

    def length_or_zero(s):
        return s.str.len().fillna(0).astype("int32")

    assert register_vectorized_function(spark, "text_length_or_zero", length_or_zero, "int")
    assert not register_vectorized_function(spark, "text_length_or_zero", length_or_zero, "int")
    df = spark.createDataFrame([("abc",), (None,), ("",)], "s string")
    assert [r.n for r in df.select(F.expr("text_length_or_zero(s)").alias("n")).collect()] == [3, 0, 0]
