"""Jobs over ``corpus_lines``: lines of log files in the order the files landed.

Corpus order is ``arrived_at``, then ``source_file``, then ``line_no``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import text
from tessera.operators.ordering import head_tail, with_global_position
from tessera.session import fresh_dir
from tessera.sources.files import append_text, merge_text, read_appended_text
from tessera.sources.sinks import parquet_sink
from tessera.sources.tables import read_table

CORPUS_ORDER = ["arrived_at", "source_file", "line_no"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each white-space separated word, case and punctuation kept."""
    return text.word_count(_lines(spark, data_dir).select("value"))


def word_count_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of tokens split on non-word characters, numbered in word order."""
    return text.word_count_sorted(_lines(spark, data_dir).select("value"))


def word_count_prefix(spark: SparkSession, data_dir: str, prefix: str = "a") -> DataFrame:
    """Counts of words starting with ``prefix`` in either case, case kept in the result."""
    return text.word_count_prefix(_lines(spark, data_dir).select("value"), prefix)


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct white-space separated words."""
    return text.vocabulary_size(_lines(spark, data_dir).select("value"))


def corpus_head_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first and last ``n`` lines in corpus order."""
    ends = head_tail(_lines(spark, data_dir), CORPUS_ORDER, n)
    return ends.select("side", "pos", "source_file", "line_no", "value")


def corpus_merge(spark: SparkSession, data_dir: str, files: int = 1, out_dir: str | None = None) -> DataFrame:
    """Compacts the corpus into ``files`` text files in corpus order; returns ``(pos, value)``."""
    lines = _lines(spark, data_dir).select(*CORPUS_ORDER, "value")
    return merge_text(lines, CORPUS_ORDER, out_dir or fresh_dir(spark, "corpus-merge"), files)


def corpus_line_positions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every line with its 1-based place ``pos`` in corpus order, written as a table that later jobs can join on."""
    lines = with_global_position(_lines(spark, data_dir), CORPUS_ORDER)
    path = parquet_sink(lines.select("pos", "source_file", "line_no", "value", "arrived_at"),
                        out_dir or fresh_dir(spark, "corpus-positions"))
    return spark.read.parquet(path)


def _default_cut(lines: DataFrame) -> dt.datetime:
    """Midpoint of the arrival span (one aggregate row reaches the driver)."""
    row = lines.agg(F.min("arrived_at").alias("lo"), F.max("arrived_at").alias("hi")).first()
    if row["lo"] is None:
        return dt.datetime(1970, 1, 1)
    return row["lo"] + (row["hi"] - row["lo"]) / 2


def corpus_append(spark: SparkSession, data_dir: str, cut: dt.datetime | None = None,
                  out_dir: str | None = None, files: int = 8) -> DataFrame:
    """Writes lines that arrived before ``cut``, then appends the rest in a second write.

    Each write makes up to ``files`` files, in corpus order, with one task for each.  Returns the final output read back as ``(pos, value)``.
    """
    lines = _lines(spark, data_dir).select(*CORPUS_ORDER, "value")
    cut = cut or _default_cut(lines)
    path = out_dir or fresh_dir(spark, "corpus-append")
    # From text, so the wall-clock cut does not depend on any time zone.
    boundary = F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz")
    append_text(lines.where(F.col("arrived_at") < boundary), CORPUS_ORDER, path, seq=0, files=files)
    append_text(lines.where(~(F.col("arrived_at") < boundary)), CORPUS_ORDER, path, seq=1, files=files)
    return read_appended_text(spark, path)


# Expected results in DuckDB.
WHITESPACE_TOKENS_SQL = r"""
SELECT unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) AS word FROM corpus_lines
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM ({WHITESPACE_TOKENS_SQL}) WHERE word <> '' GROUP BY word
"""

WORD_COUNT_SORTED_SQL = r"""
WITH t AS (SELECT unnest(regexp_split_to_array(value, '[^A-Za-z0-9_]+')) AS word FROM corpus_lines),
c AS (SELECT word, count(*) AS count FROM t WHERE word <> '' GROUP BY word)
SELECT row_number() OVER (ORDER BY word) AS pos, word, count FROM c
"""

WORD_COUNT_PREFIX_SQL = f"""
SELECT word, count(*) AS count FROM ({WHITESPACE_TOKENS_SQL})
WHERE word <> '' AND starts_with(lower(word), 'a') GROUP BY word
"""

VOCABULARY_SIZE_SQL = f"""
SELECT count(DISTINCT word) AS n_words FROM ({WHITESPACE_TOKENS_SQL}) WHERE word <> ''
"""

CORPUS_HEAD_TAIL_SQL = """
WITH h AS (SELECT 'head' AS side, CAST(row_number() OVER (ORDER BY arrived_at, source_file, line_no) AS INTEGER) AS pos,
                  source_file, line_no, value FROM corpus_lines),
     t AS (SELECT 'tail' AS side, CAST(row_number() OVER (ORDER BY arrived_at DESC, source_file DESC, line_no DESC) AS INTEGER) AS pos,
                  source_file, line_no, value FROM corpus_lines)
SELECT * FROM h WHERE pos <= 5 UNION ALL SELECT * FROM t WHERE pos <= 5
"""

CORPUS_LINE_POSITIONS_SQL = """
SELECT row_number() OVER (ORDER BY arrived_at, source_file, line_no) AS pos, source_file, line_no, value, arrived_at
FROM corpus_lines
"""

CORPUS_MERGE_SQL = """
SELECT row_number() OVER (ORDER BY arrived_at, source_file, line_no) AS pos, value FROM corpus_lines
"""
