"""Word statistics over a text column.

All counts are ``explode`` + ``groupBy().count()``: Spark aggregates partially
inside each task before the shuffle (a combiner), so a word that makes up a
third of the corpus costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import tokenize
from tessera.operators.ordering import with_global_position


def tokens(df: DataFrame, col: str = "value", mode: str = "whitespace", keep: list[str] | None = None) -> DataFrame:
    """One row per token of ``col`` (column ``word``), with the ``keep`` columns."""
    return df.select(*(keep or []), F.explode(tokenize(col, mode)).alias("word"))


def word_count(df: DataFrame, col: str = "value", mode: str = "whitespace") -> DataFrame:
    """``(word, count)``: occurrences of each distinct token."""
    return tokens(df, col, mode).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_sorted(df: DataFrame, col: str = "value", mode: str = "nonword") -> DataFrame:
    """``(pos, word, count)`` in code-point order of the word, ``pos`` from 1."""
    counts = word_count(df, col, mode)
    return with_global_position(counts, ["word"]).select("pos", "word", "count")


def word_count_prefix(df: DataFrame, prefix: str, col: str = "value", mode: str = "whitespace") -> DataFrame:
    """Counts of tokens whose lower-case form starts with the lower-case ``prefix``.

    The test ignores case, the result keeps it: 'And' and 'and' stay apart.
    The filter runs before the shuffle, so only qualifying tokens move.
    """
    t = tokens(df, col, mode)
    return (t.where(F.startswith(F.lower("word"), F.lower(F.lit(prefix))))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def vocabulary_size(df: DataFrame, col: str = "value", mode: str = "whitespace") -> DataFrame:
    """One row ``n_words``: the number of distinct tokens."""
    return tokens(df, col, mode).agg(F.count_distinct("word").alias("n_words"))


def words_by_length(df: DataFrame, keys: list[str], col: str = "value", mode: str = "space") -> DataFrame:
    """Per ``keys`` and token length, all tokens of that length sorted and comma-joined."""
    t = tokens(df, col, mode, keep=keys).withColumn("length", F.length("word").cast("int"))
    return (t.groupBy(*keys, "length")
            .agg(F.array_join(F.sort_array(F.collect_list("word")), ",").alias("words")))


def date_part_count(df: DataFrame, col: str) -> DataFrame:
    """Counts of the hyphen-separated pieces of the date text before the first space.

    Empty pieces count too; month '08' and day '08' are the same token.
    """
    date_text = F.substring_index(F.col(col), " ", 1)
    pieces = df.select(F.explode(F.split(date_text, "-", -1)).alias("token"))
    return pieces.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
