"""Passages of lines that repeat across documents, removed but for their first place.

Texts are cut where their own content says so.  A hash rolls over the hashes of the lines, and in every stretch of
``LEAST_WORDS`` words a chunk begins where it is least.  That depends on the lines of the stretch only: an inserted line
moves no boundary further on, and two texts that share a stretch share a chunk in it.  Chunks that occur again, compared
byte by byte, mark where to look.  From there, line by line, repeated passages are found whole: all runs of lines with
``LEAST_WORDS`` words or more around such a chunk are compared by a 128-bit digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint
from tessera.sources.tables import read_table

#: Words from which repeated lines count as a passage.  Each line counts as one at least, so no run has more lines.
LEAST_WORDS = 40
#: Words from which on a chunk ends.  At most half of LEAST_WORDS, so that each passage has several places for one.
CHUNK_WORDS = 20
#: Bytes that count as a word in lines with few blanks, as in scripts that do not set words apart.
WORD_BYTES = 12

#: A run is one number: its first line times this, plus how many lines it has.
_RUN = 64


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _words(line: Column) -> Column:
    return F.greatest(F.size(F.split(line, " ")), F.floor(F.octet_length(line) / WORD_BYTES).cast("int"))


def _reach(words: Column, least: int) -> Column:
    """For each line, how many lines from there on have ``least`` words together; null if all that follow have fewer."""
    def add(sum_: Column, more: Column) -> Column:
        return F.when(sum_["words"] >= least, sum_).otherwise(
            F.struct((sum_["words"] + more).alias("words"), (sum_["lines"] + 1).alias("lines")))

    def count(own: Column, k: Column) -> Column:
        none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines"))
        return F.when(own >= least, 1).otherwise(F.aggregate(
            F.slice(words, k + 1, least), none, add, lambda s: F.when(s["words"] >= least, s["lines"])))

    return F.transform(words, count)


def _runs(words: Column, backward: Column) -> Column:
    """The shortest passages that begin or end at each line; ``backward`` is ``words`` from the last line to the first."""
    begin = F.transform(_reach(words, LEAST_WORDS), lambda n, k: k.cast("long") * _RUN + n)
    end = F.transform(_reach(backward, LEAST_WORDS), lambda n, k: (F.size(words) - k - n).cast("long") * _RUN + n)
    return F.array_compact(F.array_distinct(F.concat(begin, end)))


def with_chunks(lines: DataFrame) -> DataFrame:
    """Adds ``chunks``, an array of ``code, run``, to rows of ``lines`` and their ``words``."""
    rows = lines.withColumn("hashes", F.transform("lines", lambda line: F.xxhash64(line)))

    def roll(n: Column, k: Column) -> Column:
        return F.when(n.isNotNull(), F.struct(F.xxhash64(F.slice("hashes", k + 1, n)).alias("code"),
                                              (k.cast("long") * _RUN + n).alias("run")))

    def least(n: Column, k: Column) -> Column:
        inside = F.filter(F.slice("rolled", k + 1, n), lambda c: _first_line(c["run"]) + _n_lines(c["run"]) <= k + n)
        return F.when(n.isNotNull(), F.array_min(inside))

    # An array that is named once, inside a function of each line, would be computed anew for every line.
    rows = rows.withColumn("rolled", F.when(F.size("hashes") > 0, F.transform(_reach(F.col("words"), CHUNK_WORDS), roll)))
    chunks = F.array_compact(F.array_distinct(F.transform(_reach(F.col("words"), LEAST_WORDS), least)))
    return rows.withColumn("chunks", F.when(F.size("rolled") > 0, chunks)).drop("hashes", "rolled")


def _first_line(run: Column) -> Column:
    return F.shiftright(run, 6).cast("int")


def _n_lines(run: Column) -> Column:
    return F.pmod(run, F.lit(_RUN)).cast("int")


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """``code`` of each chunk that stands in more than one place, byte for byte."""
    # An outer explode, as Spark tests for an inner one whether the array is empty, and builds it twice for that.
    text = F.array_join(F.slice("lines", _first_line(F.col("chunk.run")) + 1, _n_lines(F.col("chunk.run"))), "\n")
    chunks = with_chunks(_text_lines(docs)).select("lines", F.explode_outer("chunks").alias("chunk"))
    return (chunks.where("chunk is not null").select("chunk.code", text.alias("text")).groupBy("code", "text").agg(F.count("code").alias("n"))
            .where("n > 1").select("code").distinct())


def _text_lines(docs: DataFrame) -> DataFrame:
    lines = docs.where("doc_id is not null and text is not null").select("doc_id", _lines(F.col("text")).alias("lines"))
    return lines.withColumn("words", F.transform("lines", _words))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, run)``: passages that an earlier document, or the same one further up, has as well."""
    lines = with_chunks(_text_lines(docs)).withColumns({"codes": F.transform("lines", F.md5), "backward": F.reverse("words")})
    lines = lines.select("doc_id", "chunks", "codes", _runs(F.col("words"), F.col("backward")).alias("runs"))
    coded = F.transform("runs", lambda run: F.struct(run.alias("run"), F.unhex(F.md5(F.array_join(
        F.slice("codes", _first_line(run) + 1, _n_lines(run)), ""))).alias("code")))
    lines = checkpoint(lines.select("doc_id", "chunks", coded.alias("runs")))

    shared = lines.select("doc_id", F.inline("chunks")).join(repeated_chunks(docs), "code")
    shared = shared.groupBy("doc_id").agg(F.collect_set("run").alias("shared"))
    around = F.filter("runs", lambda r: F.exists("shared", lambda c: (_first_line(c) >= _first_line(r["run"])) & (
        _first_line(c) + _n_lines(c) <= _first_line(r["run"]) + _n_lines(r["run"]))))
    runs = lines.join(shared, "doc_id").select("doc_id", F.inline_outer(around)).where("code is not null")
    first = runs.groupBy("code").agg(F.min(F.struct("doc_id", "run")).alias("first"), F.count("run").alias("n"))
    # In one document, a repeat that overlaps the first place would take lines from it.
    later = (F.col("doc_id") != F.col("first.doc_id")) | (
        _first_line(F.col("run")) >= _first_line(F.col("first.run")) + _n_lines(F.col("first.run")))
    return runs.join(first.where("n > 1"), "code").where(later).select("doc_id", "run")


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and ``removed_words``, how many words that were.

    A passage is a run of lines with LEAST_WORDS words or more.  It stays in the document with the smallest
    ``doc_id`` that has it, where it stands first.  All other columns and rows are kept; an input column called
    ``removed_words`` is replaced.  A text that consists of repeated passages becomes empty, a null text stays null,
    and rows without ``doc_id`` keep their text.  Rows with equal ``doc_id`` count as one document.
    """
    gone = repeated_runs(docs).groupBy("doc_id").agg(F.collect_set("run").alias("runs"))
    gone = gone.select("doc_id", F.array_distinct(F.flatten(F.transform("runs", lambda run: F.sequence(
        _first_line(run), _first_line(run) + _n_lines(run) - 1)))).alias("gone"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    rows = rows.join(gone.hint("shuffle_hash"), F.col("id") == F.col("doc_id"), "left")
    rows = rows.select("row", "gone", F.when(F.col("gone").isNotNull(), _lines(F.col("row.text"))).alias("lines"))

    def joined(places: Column) -> Column:
        return F.array_join(F.transform(places, lambda k: F.get("lines", k)), "\n")

    kept = joined(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone"))
    text = F.when(F.col("lines").isNotNull(), kept).otherwise(F.col("row.text"))
    words = F.when(F.col("lines").isNotNull(), F.regexp_count(joined(F.col("gone")), F.lit(r"\S+"))).otherwise(0)
    return rows.select(F.col("row").withField("text", text).withField("removed_words", words).alias("row")).select("row.*")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    return without_repeated_chunks(read_table(spark, data_dir, "documents").select("doc_id", "text"))
