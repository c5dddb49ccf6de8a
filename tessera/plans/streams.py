"""Streaming jobs over log files of corpus lines landing in a folder.

Batches default to up to 1,000 files, which suits replaying a backlog; a
smaller ``files_per_batch`` bounds the size of each batch for steady arrival.

The folder holds one file per log file (columns ``source_file``, ``line_no``,
``value``, ``arrived_at``); files are taken in the order they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import fresh_dir
from tessera.streaming import jobs

LINES_SCHEMA = "source_file string, line_no bigint, value string, arrived_at timestamp_ntz"
COLUMNS = ["source_file", "line_no", "value", "arrived_at"]


def ingest_lines(spark: SparkSession, landing_dir: str, table_dir: str | None = None,
                 checkpoint_dir: str | None = None, files_per_batch: int = 1000) -> DataFrame:
    """Lands every new file's lines in a Parquet table, exactly once, resuming from the checkpoint."""
    table_dir = table_dir or fresh_dir(spark, "landed-lines")
    checkpoint_dir = checkpoint_dir or fresh_dir(spark, "landed-lines-checkpoint")
    stream = jobs.file_stream(spark, landing_dir, LINES_SCHEMA, files_per_batch=files_per_batch)
    with jobs.files_looked_up_together(spark):
        jobs.land_parquet(stream.select(*COLUMNS), table_dir, checkpoint_dir).awaitTermination()
    return spark.read.schema(LINES_SCHEMA).parquet(table_dir).select(*COLUMNS)


def word_count_per_file(spark: SparkSession, landing_dir: str, out_dir: str | None = None,
                        checkpoint_dir: str | None = None, files_per_batch: int = 1000) -> DataFrame:
    """Per-file word counts of a log stream, splitting at single spaces; returns all batches' rows."""
    out_dir = out_dir or fresh_dir(spark, "stream-word-count")
    checkpoint_dir = checkpoint_dir or fresh_dir(spark, "stream-word-count-checkpoint")
    stream = jobs.file_stream(spark, landing_dir, LINES_SCHEMA, files_per_batch=files_per_batch)
    with jobs.files_looked_up_together(spark):
        jobs.per_batch(stream, lambda b: jobs.batch_word_count(b, ["source_file"]), out_dir,
                       checkpoint_dir).awaitTermination()
    return spark.read.parquet(out_dir).select("source_file", "word", "count")


def words_by_length_per_file(spark: SparkSession, landing_dir: str, out_dir: str | None = None,
                             checkpoint_dir: str | None = None, files_per_batch: int = 1000) -> DataFrame:
    """Per file of a log stream, the words of each length sorted and comma-joined."""
    out_dir = out_dir or fresh_dir(spark, "stream-words-by-length")
    checkpoint_dir = checkpoint_dir or fresh_dir(spark, "stream-words-by-length-checkpoint")
    stream = jobs.file_stream(spark, landing_dir, LINES_SCHEMA, files_per_batch=files_per_batch)
    with jobs.files_looked_up_together(spark):
        jobs.per_batch(stream, lambda b: jobs.batch_words_by_length(b, ["source_file"]), out_dir,
                       checkpoint_dir).awaitTermination()
    return spark.read.parquet(out_dir).select("source_file", "length", "words")


STREAM_INGEST_LINES_SQL = "SELECT source_file, line_no, value, arrived_at FROM corpus_lines"

STREAM_WORD_COUNT_SQL = """
SELECT source_file, word, count(*) AS count
FROM (SELECT source_file, unnest(string_split(value, ' ')) AS word FROM corpus_lines) GROUP BY 1, 2
"""

STREAM_WORDS_BY_LENGTH_SQL = """
SELECT source_file, CAST(length(word) AS INTEGER) AS length, string_agg(word, ',' ORDER BY word) AS words
FROM (SELECT source_file, unnest(string_split(value, ' ')) AS word FROM corpus_lines) GROUP BY 1, 2
"""
