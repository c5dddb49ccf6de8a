"""Relational building blocks: projections, filters, grouped aggregates, joins, set ops.

These are thin on purpose: each maps to one Catalyst operator so filters and
projections are pushed into the scan and aggregates combine map-side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return df.select(*cols) if cols else df


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Renames columns, including names with spaces, ``#`` or ``-``."""
    return df.withColumnsRenamed(dict(mapping))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Casts columns; a value that does not fit becomes NULL (``try_cast``)."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    return df.where(F.col(col) == F.lit(value))


def filter_difference(df: DataFrame, a: str, b: str, bound, op: str = ">") -> DataFrame:
    """Rows where ``a - b <op> bound``; a NULL on either side never qualifies."""
    diff = F.col(a) - F.col(b)
    ops = {">": diff > bound, ">=": diff >= bound, "<": diff < bound, "<=": diff <= bound, "=": diff == bound}
    return df.where(ops[op])


def filter_between(df: DataFrame, col: Column | str, lo, hi) -> DataFrame:
    c = F.col(col) if isinstance(col, str) else col
    return df.where(c.between(lo, hi))


def filter_array_contains(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose array ``col`` holds every one of ``values``."""
    cond = F.lit(True)
    for v in values:
        cond = cond & F.array_contains(F.col(col), F.lit(v))
    return df.where(cond)


def recode(col: Column | str, mapping: Mapping, default=None) -> Column:
    """Maps values to labels; others get ``default`` (NULL by default)."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == F.lit(k), F.lit(v)) if expr is None else expr.when(c == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def group_sum(df: DataFrame, keys: Sequence[str], cols: Mapping[str, str], cast: str = "bigint") -> DataFrame:
    """Sum per group of each ``{output: input}`` column; NULL when a group has no values."""
    return df.groupBy(*keys).agg(*[F.sum(src).cast(cast).alias(out) for out, src in cols.items()])


def group_count(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def row_counts(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` and ``n_distinct`` (rows equal in every column, NULLs equal).

    The distinct count is over a struct of all columns, which is never NULL,
    so rows holding NULLs are counted; Spark plans it as a two-stage aggregate.
    """
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count_distinct(F.struct(*df.columns)).alias("n_distinct"))


def duplicate_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """Rows occurring more than once, with their multiplicity (NULLs group together)."""
    cols = df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Positional union keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.union(d)
    return out


def join_using(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    return left.join(right, list(cols), how)


def filter_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Case-sensitive SQL ``LIKE``."""
    return df.where(F.col(col).like(pattern))


def group_mean(df: DataFrame, keys: Sequence[str], col: str, name: str = "mean") -> DataFrame:
    """Mean per group, ignoring NULLs."""
    return df.groupBy(*keys).agg(F.avg(col).alias(name))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct tuples of ``cols`` (``DISTINCT a, b`` covers both columns)."""
    return df.select(*cols).distinct()


def drop_duplicates(df: DataFrame, key: str | None = None) -> DataFrame:
    """Rows equal in every column count once.

    Tasks that read wide rows keep all their different ones in memory, which is many where files are well compressed.
    With ``key``, a column that differs between most rows, the rows are dealt out by it first, in parts of even size.
    """
    return df.repartition(key).distinct() if key else df.distinct()


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: Pearson correlation and sample covariance over complete pairs.

    The correlation is NULL (not an error) for fewer than two pairs or a
    constant column.
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    return pairs.agg(F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys)).alias("pearson"),
                     F.covar_samp(xs, ys).alias("covariance"))


def secondary_sort(df: DataFrame, keys: Sequence[str], col: str, name: str = "values") -> DataFrame:
    """All values of ``col`` per key as one ascending list, duplicates kept.

    The list is the result itself, so each key's values meet in one task;
    use :func:`secondary_sort_rows` when a key's values may not fit one row.
    """
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(col)).alias(name))


def secondary_sort_rows(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """The same order as rows: equal keys share a partition, sorted by key then value."""
    return df.select(*keys, col).repartition(*keys).sortWithinPartitions(*keys, col)


def group_concat(df: DataFrame, keys: Sequence[str], col: str, sep: str = ",", name: str = "joined") -> DataFrame:
    """A group's strings sorted and joined with ``sep``, duplicates kept."""
    return df.groupBy(*keys).agg(F.array_join(F.sort_array(F.collect_list(col)), sep).alias(name))


def group_intersect(df: DataFrame, keys: Sequence[str], array_col: str, name: str = "common") -> DataFrame:
    """Elements present in every array of the group (sorted, distinct).

    Elements are exploded and counted per group; an element is common when
    its count equals the number of rows in the group.  Work is aggregated
    partially per task, so a large group never collects its arrays in one row.
    """
    rows = df.select(*keys, F.array_distinct(array_col).alias("_a")).withColumn("_row", F.monotonically_increasing_id())
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    elems = rows.select(*keys, F.explode("_a").alias("_e")).groupBy(*keys, "_e").agg(F.count(F.lit(1)).alias("_n"))
    common = elems.join(sizes, list(keys)).where(F.col("_n") == F.col("_rows"))
    found = common.groupBy(*keys).agg(F.sort_array(F.collect_list("_e")).alias(name))
    return sizes.join(found, list(keys), "left").select(
        *keys, F.coalesce(F.col(name), F.array().cast(df.schema[array_col].dataType)).alias(name))


def join_inner(left: DataFrame, right: DataFrame, lkey: str, rkey: str, key_type: str | None = None) -> DataFrame:
    """Inner equi-join; with ``key_type`` the left key is read as that type (bad text matches nothing)."""
    lk = F.col(lkey).try_cast(key_type) if key_type else F.col(lkey)
    return left.join(right, lk == right[rkey], "inner")


def join_subsets(df: DataFrame, pred_a: Column, pred_b: Column, key: str, cols: Sequence[str],
                 prefixes: tuple[str, str] = ("a_", "b_")) -> DataFrame:
    """Every (row of subset A, row of subset B) pair sharing ``key``, with prefixed column names.

    The output is the per-key product by definition; the equi-join lets AQE
    split a key that holds many rows over several tasks.
    """
    a = df.where(pred_a).select(*[F.col(c).alias(prefixes[0] + c) for c in cols])
    b = df.where(pred_b).select(*[F.col(c).alias(prefixes[1] + c) for c in cols])
    return a.join(b, F.col(prefixes[0] + key) == F.col(prefixes[1] + key))


def order_by(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Total order on the keys (a range-partitioned sort)."""
    return df.orderBy(*keys)


def preview(df: DataFrame, n: int, order: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order`` when given (a bounded top-n)."""
    return (df.orderBy(*order) if order else df).limit(n)


def difference_ratio(a: str, b: str) -> tuple[Column, Column]:
    """``a - b`` and the floating-point ratio ``a / b`` (NULL when b is 0)."""
    return (F.col(a) - F.col(b)).alias(f"{a}_minus_{b}"), F.try_divide(F.col(a).cast("double"), F.col(b)).alias(
        f"{a}_over_{b}")


def string_index(df: DataFrame, col: str, name: str = "index") -> DataFrame:
    """``(value, index)``: values numbered 0.. by descending frequency, ties by value.

    Counting is distributed and numbering uses global positions, so the list
    of distinct values never reaches the driver.
    """
    from tessera.operators.ordering import with_global_position

    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ranked = with_global_position(counts, [F.col("_n").desc(), F.col(col).asc()], "_pos")
    return ranked.select(col, (F.col("_pos") - 1).cast("double").alias(name))
