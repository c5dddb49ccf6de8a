"""Sparse matrix product over ``matrix_entries`` (tagged M and N cells, one per input line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import numeric
from tessera.sources.tables import read_table


def matrix_entries_with_report(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Usable cells and the one-row report of entries ignored for a bad tag or value."""
    return numeric.matrix_entries(read_table(spark, data_dir, "matrix_entries"))


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product of M and N where a repeated cell keeps its first value (smallest entry_no)."""
    cells, _ = matrix_entries_with_report(spark, data_dir)
    return numeric.matrix_multiply(numeric.resolve_cells(cells, "first"))


def matrix_multiply_summed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product of M and N where repeated cells are added together first."""
    cells, _ = matrix_entries_with_report(spark, data_dir)
    return numeric.matrix_multiply(numeric.resolve_cells(cells, "sum"))


def _product_sql(cell_value: str) -> str:
    return f"""
WITH e AS (SELECT tag, row_idx AS i, col_idx AS j, CAST(value AS DOUBLE) AS v, entry_no
           FROM matrix_entries WHERE tag IN ('M', 'N') AND value IS NOT NULL),
c AS (SELECT tag, i, j, {cell_value} AS v FROM e GROUP BY tag, i, j),
p AS (SELECT m.i, n.j AS k, sum(m.v * n.v) AS value
      FROM c m JOIN c n ON m.tag = 'M' AND n.tag = 'N' AND m.j = n.i GROUP BY m.i, n.j)
SELECT i, k, value FROM p WHERE value <> 0
"""


MATRIX_MULTIPLY_SQL = _product_sql("arg_min(v, entry_no)")
MATRIX_MULTIPLY_SUMMED_SQL = _product_sql("sum(v)")


def matrix_entry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: entries ignored for a tag other than 'M'/'N' and for a missing value."""
    return matrix_entries_with_report(spark, data_dir)[1]


MATRIX_ENTRY_REPORT_SQL = """
SELECT CAST(count(*) FILTER (WHERE tag IS NULL OR tag NOT IN ('M', 'N')) AS BIGINT) AS bad_tag,
       CAST(count(*) FILTER (WHERE tag IN ('M', 'N') AND value IS NULL) AS BIGINT) AS null_value
FROM matrix_entries
"""
