"""Search jobs over ``product_reviews`` (reviewer names, texts, summaries, scores as text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import search_tokens
from tessera.functions.udfs import register_name_functions
from tessera.operators import search
from tessera.operators.ordering import top_per_key
from tessera.session import checkpoint
from tessera.sources.tables import read_table


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_reviews")


def review_search_exact(spark: SparkSession, data_dir: str, value: str = "A Customer") -> DataFrame:
    df = _reviews(spark, data_dir)
    return df.where(search.search_exact("reviewer_name", value)).select("id", "reviewer_name")


def review_search_term(spark: SparkSession, data_dir: str, term: str = "sel") -> DataFrame:
    return _reviews(spark, data_dir).where(search.search_term("review_text", term)).select("id")


def review_search_wildcard(spark: SparkSession, data_dir: str, pattern: str = "*tike") -> DataFrame:
    return _reviews(spark, data_dir).where(search.search_wildcard("summary", pattern)).select("id", "summary")


def review_search_word_wildcard(spark: SparkSession, data_dir: str, pattern: str = "*sel") -> DataFrame:
    """Reviews with a word in the reviewer's name that matches ``pattern``, ignoring case."""
    return (_reviews(spark, data_dir).where(search.search_word_wildcard("reviewer_name", pattern))
            .select("id", "reviewer_name"))


def product_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most distinctive words of each product's reviews: ``(asin, rank, word, n, score)``.

    The score is the word's count times the logarithm of how few products have it; words that all have score 0.
    """
    words = _reviews(spark, data_dir).select("asin", F.explode(search_tokens("review_text")).alias("word"))
    counts = checkpoint(words.groupBy("asin", "word").agg(F.count(F.lit(1)).alias("n")))
    products = counts.agg(F.count_distinct("asin")).first()[0]
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("n") * F.log(F.lit(products) / F.col("d")), 6))
    best = top_per_key(scored.where("score > 0"), "asin", [F.col("score").desc(), F.col("word")], k)
    return best.select("asin", "rank", "word", "n", "score")


def review_search_overall_range(spark: SparkSession, data_dir: str, lo: str = "3", hi: str = "4") -> DataFrame:
    df = _reviews(spark, data_dir)
    return df.where(search.search_range("overall", lo, hi, numeric=False)).select("id", "overall")


def review_search_fuzzy(spark: SparkSession, data_dir: str, term: str = "Kalo", similarity: float = 0.5) -> DataFrame:
    df = _reviews(spark, data_dir)
    return df.where(search.search_fuzzy("reviewer_name", term, similarity)).select("id", "reviewer_name")


def review_search_proximity(spark: SparkSession, data_dir: str, terms: tuple[str, ...] = ("tike", "fro"),
                            slop: int = 5) -> DataFrame:
    return _reviews(spark, data_dir).where(search.search_proximity("summary", list(terms), slop)).select("id")


def review_search_combined(spark: SparkSession, data_dir: str, lo: float | None = 4, hi: float | None = None,
                           name_pattern: str = "*a") -> DataFrame:
    df = _reviews(spark, data_dir)
    both = search.search_range("overall", lo, hi) & search.search_wildcard("reviewer_name", name_pattern)
    return df.where(both).select("id", "overall", "reviewer_name")


def reviewer_name_prefix(spark: SparkSession, data_dir: str, prefix: str = "j") -> DataFrame:
    """Reviews whose reviewer has a name part starting with ``prefix`` (any case).

    ``display_name`` and ``name_length`` are the session's SQL functions,
    registered here if absent.
    """
    register_name_functions(spark)
    df = _reviews(spark, data_dir).where(search.name_part_prefix("reviewer_name", prefix))
    return df.select("id", F.expr("display_name(reviewer_name)").alias("display_name"),
                     F.expr("name_length(reviewer_name)").alias("name_length"))


_TOKENS_SQL = r"list_filter(regexp_split_to_array(lower({c}), '[^\p{{L}}\p{{Nd}}]+'), lambda x: x <> '')"

REVIEW_SEARCH_EXACT_SQL = "SELECT id, reviewer_name FROM product_reviews WHERE reviewer_name = 'A Customer'"

REVIEW_SEARCH_TERM_SQL = f"""
SELECT id FROM product_reviews WHERE list_contains({_TOKENS_SQL.format(c='review_text')}, 'sel')
"""

REVIEW_SEARCH_WORD_WILDCARD_SQL = f"""
SELECT id, reviewer_name FROM product_reviews
WHERE len(list_filter({_TOKENS_SQL.format(c='reviewer_name')}, lambda x: x LIKE '%sel')) > 0
"""

PRODUCT_KEYWORDS_SQL = f"""
WITH t AS (SELECT asin, unnest({_TOKENS_SQL.format(c='review_text')}) AS word FROM product_reviews),
c AS (SELECT asin, word, count(*) AS n FROM t GROUP BY ALL),
s AS (SELECT asin, word, n,
             round(n * ln((SELECT count(DISTINCT asin) FROM c) / count(*) OVER (PARTITION BY word)), 6) AS score FROM c),
r AS (SELECT asin, CAST(row_number() OVER (PARTITION BY asin ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, score
      FROM s WHERE score > 0)
SELECT * FROM r WHERE rank <= 10
"""

REVIEW_SEARCH_WILDCARD_SQL = "SELECT id, summary FROM product_reviews WHERE summary LIKE '%tike'"

REVIEW_SEARCH_OVERALL_RANGE_SQL = "SELECT id, overall FROM product_reviews WHERE overall >= '3' AND overall <= '4'"

REVIEW_SEARCH_FUZZY_SQL = "SELECT id, reviewer_name FROM product_reviews WHERE levenshtein(reviewer_name, 'Kalo') <= 2"

REVIEW_SEARCH_PROXIMITY_SQL = f"""
WITH t AS (SELECT id, {_TOKENS_SQL.format(c='summary')} AS toks FROM product_reviews),
p AS (SELECT id, unnest(toks) AS tok, unnest(range(len(toks))) AS pos FROM t)
SELECT DISTINCT a.id FROM p a JOIN p b ON a.id = b.id
WHERE a.tok = 'tike' AND b.tok = 'fro' AND a.pos <> b.pos AND abs((b.pos - 1) - a.pos) <= 5
"""

REVIEW_SEARCH_COMBINED_SQL = """
SELECT id, overall, reviewer_name FROM product_reviews
WHERE TRY_CAST(overall AS DOUBLE) >= 4 AND reviewer_name LIKE '%a'
"""

REVIEWER_NAME_PREFIX_SQL = r"""
SELECT id, upper(left(reviewer_name, 1)) || substr(reviewer_name, 2) AS display_name,
       CAST(length(reviewer_name) AS INTEGER) AS name_length
FROM product_reviews
WHERE list_bool_or(list_transform(regexp_split_to_array(reviewer_name, '[ \t\n\r\f]+'),
                                  lambda x: starts_with(lower(x), 'j')))
"""
