import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import text
from tessera.operators.ordering import with_global_position

# Generated text mixes letters, accents, punctuation and every kind of blank.
TEXT = st.text(alphabet=st.sampled_from(list("abAB é,.!_9 \t\n\r\f")), max_size=30)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), max_size=8))
def test_word_counts_match_python(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {r.word: r["count"] for r in text.word_count(df).collect()}
    want = Counter(t for v in lines if v is not None for t in re.split(r"[ \t\n\r\f]+", v) if t)
    assert got == dict(want)
    nonword = {r.word: r["count"] for r in text.word_count_sorted(df).collect()}
    want_nw = Counter(t for v in lines if v is not None for t in re.split(r"[^A-Za-z0-9_]+", v) if t)
    assert nonword == dict(want_nw)
    spaced = [r.word for r in text.tokens(df, mode="space").collect()]
    assert sorted(spaced) == sorted(t for v in lines if v is not None for t in v.split(" "))


@SETTINGS
@given(st.lists(st.tuples(st.integers(-3, 3), st.integers(0, 5)), max_size=40))
def test_positions_follow_the_order(spark, rows):
    df = spark.createDataFrame(rows, "a int, b int")
    got = sorted(with_global_position(df, ["a", "b"]).collect(), key=lambda r: r.pos)
    assert [r.pos for r in got] == list(range(1, len(rows) + 1))
    assert [(r.a, r.b) for r in got] == sorted(rows)
