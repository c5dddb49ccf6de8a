"""A training corpus from raw documents: each stage works on what the one before it kept.

``run(spark, data_dir)`` applies the stages to the ``documents`` table and writes each result as Parquet in the shared
folder.  The last stage returns packed pieces; all others return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import contamination, languages, line_chunks, packing, similar_texts
from tessera.session import fresh_dir
from tessera.sources.tables import read_table

#: Share of a document's words that must be more like one language than another.
LEAST_CLEAR = 0.3


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for those in ``ids(doc_id)``.

    The ids are written first.  Spark then knows how many there are, and moves the texts only if they are many.
    """
    path = fresh_dir(docs.sparkSession, "dropped")
    ids.select("doc_id").distinct().write.parquet(path)
    return docs.join(docs.sparkSession.read.parquet(path), "doc_id", "left_anti").select(docs.columns)


def _one_row_each(docs: DataFrame) -> DataFrame:
    """One row for each ``doc_id``: of several, the one whose text sorts first.  Rows without ``doc_id`` go."""
    docs = docs.where("doc_id is not null")
    path = fresh_dir(docs.sparkSession, "repeated")
    docs.groupBy("doc_id").agg(F.count("doc_id").alias("rows")).where("rows > 1").select("doc_id").write.parquet(path)
    repeated = docs.sparkSession.read.parquet(path)
    first = docs.join(repeated, "doc_id", "left_semi").select(docs.columns).groupBy("doc_id").agg(
        F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("row"))
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(first.select("row.*"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts without a letter, and those whose words belong to no language in particular.

    If the labels don't teach to tell languages apart, all texts with letters stay.  Repeated rows become one, null texts
    and rows without ``doc_id`` go, and an empty table stays empty.
    """
    docs = _one_row_each(docs)
    model = languages.fit_languages(docs, docs["text"].isNotNull())
    if not model.learned:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _without(docs, languages.predict_languages(docs, model).where(f"lang_pred = 'und' or clear < {LEAST_CLEAR}"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes repeated passages of lines out of the texts, and drops documents that had nothing else.

    Null and empty texts stay as they are.
    """
    kept = line_chunks.without_repeated_chunks(docs).where("removed_words = 0 or trim(text) <> ''")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest ``doc_id`` of each class of near copies.  Texts without words all stay."""
    return _without(docs, similar_texts.similarity_classes(docs).where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold most of a benchmark item.  Null and empty texts stay."""
    return _without(docs, contamination.contaminated(docs, read_table(spark, data_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the texts into training sequences; a null text counts as empty."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("repeated passages", drop_repeated_passages),
    ("near copies", keep_one_of_similar),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of what all stages keep."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
