"""Parsing delimited and positional text lines into typed columns.

Every parser is a projection of ``split``, ``get`` and ``try_cast`` so it runs
inside the scan's generated code; a malformed field becomes NULL and a
malformed line can be filtered out or counted, never a job failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import WHITESPACE_RUN
from tessera.operators.ordering import with_global_position


def parse_records(lines: DataFrame, sep: str, fields: Sequence[tuple[str, str]], col: str = "value",
                  keep_bad: bool = False) -> DataFrame:
    """Picks fields by position: ``fields`` is a list of ``(name, type)`` in line order.

    ``sep`` is a regular expression.  Lines with too few fields, or a field
    that does not fit its type, are dropped unless ``keep_bad``.
    """
    parts = F.split(F.col(col), sep, -1)
    staged = lines.withColumn("_parts", parts)
    typed = staged.select(*[F.get(F.col("_parts"), i).try_cast(t).alias(n) for i, (n, t) in enumerate(fields)],
                          (F.size("_parts") >= len(fields)).alias("_complete"),
                          *[(F.get(F.col("_parts"), i).isNotNull() & F.get(F.col("_parts"), i).try_cast(t).isNull())
                            .alias(f"_bad_{i}") for i, (n, t) in enumerate(fields)])
    good = F.col("_complete")
    for i in range(len(fields)):
        good = good & ~F.col(f"_bad_{i}")
    out = typed if keep_bad else typed.where(good)
    return out.select(*[n for n, _ in fields])


def parse_adjacency_lines(lines: DataFrame, head_sep: str | None = None, col: str = "value") -> DataFrame:
    """``A -> B C`` (with ``head_sep='->'``) or ``A B C`` lines to ``(user_id, friends)`` text.

    A line without an owner is skipped; the friend list is left for
    :func:`tessera.operators.social.parse_adjacency` to clean.
    """
    value = F.trim(F.col(col))
    if head_sep:
        owner = F.trim(F.substring_index(value, head_sep, 1))
        rest = F.when(F.instr(value, head_sep) > 0,
                      F.trim(F.expr(f"substring({col}, instr({col}, '{head_sep}') + {len(head_sep)})")))
    else:
        owner = F.substring_index(value, " ", 1)
        rest = F.trim(F.expr(f"substring(trim({col}), length(substring_index(trim({col}), ' ', 1)) + 1)"))
    parsed = lines.select(owner.alias("_owner"), rest.alias("friends"))
    parsed = parsed.where(F.col("_owner").rlike("^[0-9]+$"))
    return parsed.select(F.col("_owner").try_cast("bigint").alias("user_id"),
                         F.regexp_replace("friends", WHITESPACE_RUN, " ").alias("friends"))


def parse_matrix_lines(lines: DataFrame, col: str = "value", order: Sequence[str] = ()) -> DataFrame:
    """``tag,row,col,value[,...]`` lines to matrix entries; extra fields are ignored.

    Returns ``(entry_no, tag, row_idx, col_idx, value)``.  ``entry_no`` follows the columns named in ``order``, for
    files those of :func:`tessera.sources.files.read_text_ordered`.  Without them it follows the scan, which
    reads several files in no set order.
    """
    parts = F.split(F.col(col), ",", -1)
    numbered = (with_global_position(lines, order).withColumnRenamed("pos", "entry_no") if order
                else lines.withColumn("entry_no", F.monotonically_increasing_id()))
    staged = numbered.withColumn("_p", parts)
    return staged.select(
        "entry_no", F.get("_p", 0).alias("tag"), F.trim(F.get("_p", 1)).try_cast("bigint").alias("row_idx"),
        F.trim(F.get("_p", 2)).try_cast("bigint").alias("col_idx"),
        F.trim(F.get("_p", 3)).try_cast("double").alias("value"),
    ).where(F.col("row_idx").isNotNull() & F.col("col_idx").isNotNull())


def split_array_field(df: DataFrame, col: str, item_sep: str) -> DataFrame:
    """A second delimiter inside one field: the text split into an ordered array (NULL stays NULL)."""
    import re

    return df.withColumn(col, F.split(F.col(col), re.escape(item_sep), -1))
