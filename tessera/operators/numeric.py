"""Number jobs: divisor flags and sparse matrix products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Bases that decide primality for every number below the limit; the last ones do for all 64-bit integers.
_BASES = (2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37)
_SMALL_BASES, _SMALL = _BASES[:4], 3_000_000_000


def _is_witness(n: Column, base: int, kind: str) -> Column:
    """True if ``base`` proves that ``n`` is composite (Miller and Rabin's test).

    Raises the base to the power n - 1 by squaring, modulo n, with products of type ``kind``.  For a prime the result is
    1, and on the way only 1 and n - 1 have the square 1.
    """
    number, a = n.cast(kind), F.lit(base).cast(kind)
    start = F.struct(F.lit(1).cast(kind).alias("x"), F.lit(False).alias("composite"))

    def step(state: Column, bit: Column) -> Column:
        x = state["x"]
        square = (x * x % number).cast(kind)
        root = (square == 1) & (x != 1) & (x != number - 1)
        return F.struct(F.when(bit == "1", (square * a % number).cast(kind)).otherwise(square).alias("x"),
                        (state["composite"] | root).alias("composite"))

    return F.aggregate(F.split(F.bin(n - 1), ""), start, step, lambda s: s["composite"] | (s["x"] != 1))


def is_prime(n: Column) -> Column:
    """Whether a bigint is prime, exact for all 64-bit integers.  The work grows with its digits, not its size."""
    def passes(bases: tuple[int, ...], kind: str) -> Column:
        found = F.lit(True)
        for base in reversed(bases):
            found = F.when(_is_witness(n, base, kind), False).otherwise(found)
        return found

    divided = F.lit(False)
    for base in _BASES:
        divided = divided | (n % base == 0)
    return (F.when(n < 2, False).when(n.isin(*_BASES), True).when(divided, False)
            .when(n < _SMALL, passes(_SMALL_BASES, "bigint")).otherwise(passes(_BASES, "decimal(38,0)")))


def prime_flags(df: DataFrame, col: str) -> DataFrame:
    """``(n, composite, is_prime)`` per distinct non-null integer of ``col``.

    ``composite`` is 1 when some d in 2..floor(sqrt(n)) divides n, so 0, 1 and negatives get 0.
    """
    values = df.select(F.col(col).cast("bigint").alias("n")).where(F.col("n").isNotNull()).distinct()
    flagged = values.withColumn("is_prime", is_prime(F.col("n")))
    return flagged.select("n", ((F.col("n") >= 2) & ~F.col("is_prime")).cast("int").alias("composite"), "is_prime")


def matrix_entries(entries: DataFrame, tag_col: str = "tag", row_col: str = "row_idx", col_col: str = "col_idx",
                   value_col: str = "value", order_col: str = "entry_no") -> tuple[DataFrame, DataFrame]:
    """Splits tagged entries into usable ``(tag, i, j, v, order)`` rows and a report.

    Usable entries have tag exactly 'M' or 'N' and a non-null value.  The
    report has one row: ``bad_tag`` and ``null_value`` counts.
    """
    good_tag = F.col(tag_col).isin("M", "N")
    usable = entries.where(good_tag & F.col(value_col).isNotNull()).select(
        F.col(tag_col).alias("tag"), F.col(row_col).alias("i"), F.col(col_col).alias("j"),
        F.col(value_col).cast("double").alias("v"), F.col(order_col).alias("order"))
    report = entries.agg(
        F.sum(F.when(~F.coalesce(good_tag, F.lit(False)), 1).otherwise(0)).cast("bigint").alias("bad_tag"),
        F.sum(F.when(F.coalesce(good_tag, F.lit(False)) & F.col(value_col).isNull(), 1).otherwise(0))
        .cast("bigint").alias("null_value"),
    ).fillna(0)
    return usable, report


def resolve_cells(cells: DataFrame, duplicates: str = "first") -> DataFrame:
    """One value per (tag, i, j): the entry with the smallest order (``first``) or the ``sum``."""
    if duplicates == "first":
        agg = F.min_by("v", "order").alias("v")
    elif duplicates == "sum":
        agg = F.sum("v").alias("v")
    else:
        raise ValueError(f"unknown duplicates rule {duplicates!r}")
    return cells.groupBy("tag", "i", "j").agg(agg)


def matrix_multiply(cells: DataFrame) -> DataFrame:
    """Sparse product ``(i, k, value)`` of resolved M and N cells; zero sums are omitted.

    M(i, j) meets N(j, k) on the inner index j.  The products of an inner index
    shared by many cells of both sides are spread over many tasks;
    the sums are partial-aggregated per task before the final shuffle on (i, k).
    """
    from tessera.operators.skew import balanced_join
    from tessera.session import checkpoint

    # Resolved once: the heavy-key scan and the product both read this checkpoint.
    cells = checkpoint(cells)
    m = cells.where(F.col("tag") == "M").select("i", "j", F.col("v").alias("mv"))
    n = cells.where(F.col("tag") == "N").select(F.col("i").alias("j"), F.col("j").alias("k"), F.col("v").alias("nv"))
    pairs = balanced_join(m, n, "j")
    sums = pairs.groupBy("i", "k").agg(F.sum(F.col("mv") * F.col("nv")).alias("value"))
    return sums.where(F.col("value") != 0)
