import numpy as np

from tessera.operators import numeric
from tessera.operators.skew import balanced_join, heavy_keys


def _entries(spark, rows):
    return spark.createDataFrame(rows, "entry_no bigint, tag string, row_idx bigint, col_idx bigint, value float, note string")


GOLDEN = [(1, "M", 0, 1, 2.0, "x"), (2, "M", 1, 2, 3.0, "x"), (3, "M", 1, 4, 5.0, "x"), (4, "M", 5, 6, 4.0, "x"),
          (5, "N", 1, 2, 3.0, "x"), (6, "N", 2, 3, 4.0, "x"), (7, "N", 2, 1, 2.0, "x"), (8, "N", 1, 2, 5.0, "x")]


def _product(spark, rows, rule):
    cells, report = numeric.matrix_entries(_entries(spark, rows))
    out = numeric.matrix_multiply(numeric.resolve_cells(cells, rule))
    return {(r.i, r.k): r.value for r in out.collect()}, report.first()


def test_matrix_golden_first_value_wins(spark):
    got, _ = _product(spark, GOLDEN, "first")
    assert got == {(0, 2): 6.0, (1, 1): 6.0, (1, 3): 12.0}


def test_matrix_summed_and_ignored_entries(spark):
    rows = GOLDEN + [(9, "m", 0, 1, 1.0, "x"), (10, " N", 1, 2, 1.0, "x"), (11, "N", 1, 2, None, "x")]
    got, report = _product(spark, rows, "sum")
    assert got[(0, 2)] == 16.0
    assert (report.bad_tag, report.null_value) == (2, 1)


def test_matrix_matches_dense_product_with_salting(spark):
    rnd = np.random.default_rng(5)
    m = rnd.integers(-3, 4, size=(12, 6)).astype(float) * (rnd.random((12, 6)) < 0.25)
    n = rnd.integers(-3, 4, size=(6, 9)).astype(float) * (rnd.random((6, 9)) < 0.25)
    m[:, 0] = rnd.integers(1, 4, size=12)  # inner index 0 is dense on both sides
    n[0, :] = rnd.integers(1, 4, size=9)
    rows, e = [], 0
    for (i, j), v in np.ndenumerate(m):
        if v:
            e += 1
            rows.append((e, "M", i, j, float(v), ""))
    for (j, k), v in np.ndenumerate(n):
        if v:
            e += 1
            rows.append((e, "N", j, k, float(v), ""))
    cells, _ = numeric.matrix_entries(_entries(spark, rows))
    cells = numeric.resolve_cells(cells, "first")
    mm = cells.where("tag = 'M'").selectExpr("i", "j", "v AS mv")
    nn = cells.where("tag = 'N'").selectExpr("i AS j", "j AS k", "v AS nv")
    assert heavy_keys(mm, nn, "j", share=0.3) == [0]
    joined = balanced_join(mm, nn, "j", cuts=4, share=0.3)
    got = {}
    for r in joined.collect():
        got[(r.i, r.k)] = got.get((r.i, r.k), 0.0) + r.mv * r.nv
    dense = m @ n
    want = {(i, k): v for (i, k), v in np.ndenumerate(dense) if v}
    assert {k: v for k, v in got.items() if v} == want
    full, _ = _product(spark, rows, "first")
    assert full == want


def test_prime_flags(spark):
    df = spark.createDataFrame([(v,) for v in [2, 5, 7, 11, 4, 6, 8, 90, 0, 1, -7, 49, None, 2]], "d bigint")
    got = {r.n: (r.composite, r.is_prime) for r in numeric.prime_flags(df, "d").collect()}
    assert got == {2: (0, True), 5: (0, True), 7: (0, True), 11: (0, True), 4: (1, False), 6: (1, False),
                   8: (1, False), 90: (1, False), 0: (0, False), 1: (0, False), -7: (0, False), 49: (1, False)}


def test_primes_of_any_size(spark):
    def slow(n):
        return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))

    small = {n: slow(n) for n in [*range(-3, 1200), 2_999_999_929, 46_337 * 46_349, 2_147_483_647]}
    # The largest 64-bit prime, products of two primes, and numbers that pass the test for several small bases.
    large = {9_223_372_036_854_775_783: True, 9_223_372_036_854_775_807: False, 3_037_000_493**2: False,
             3_215_031_751: False, 3_825_123_056_546_413_051: False, 1_000_000_007 * 1_000_000_009: False,
             1_000_000_000_000_000_003: True}
    df = spark.createDataFrame([(n,) for n in small | large], "d long")
    assert {r.n: r.is_prime for r in numeric.prime_flags(df, "d").collect()} == small | large
