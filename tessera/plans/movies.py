"""Jobs over the movie list (``movie_titles``) and rating events (``movie_ratings``).

Both exports carry a header line; when it reaches the data as a row it is
recognised by its text ('movieId' and 'userId') and dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ordering, relational
from tessera.operators.overlap import most_in_common
from tessera.session import fresh_dir
from tessera.sources import catalog
from tessera.sources.catalog import drop_header_rows
from tessera.sources.sinks import parquet_sink
from tessera.sources.tables import read_table

# Declared schemas of the two export files, in column order.
TITLES_DDL = "movie_id string, title string, genres string"
RATINGS_DDL = "user_id string, movie_id bigint, rating decimal(2,1), rated_at string"


def split_genres(df: DataFrame) -> DataFrame:
    """``genres`` text split at each '|' into an ordered array; NULL stays NULL."""
    return df.withColumn("genres", F.split(F.col("genres"), "\\|", -1))


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_genres(drop_header_rows(read_table(spark, data_dir, "movie_titles"), "movie_id", "movieId"))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_header_rows(read_table(spark, data_dir, "movie_ratings"), "user_id", "userId")


def load_movie_files(spark: SparkSession, titles_paths: str | Sequence[str], ratings_paths: str | Sequence[str],
                     out_dir: str | None = None) -> DataFrame:
    """Loads movie and rating files under declared schemas and writes both tables.

    One header line per file is skipped (and a header repeated as a row is
    dropped); genres become arrays.  Returns the movies table read back.
    """
    base = out_dir or fresh_dir(spark, "movie-tables")
    movies = split_genres(drop_header_rows(catalog.read_delimited(spark, titles_paths, TITLES_DDL),
                                           "movie_id", "movieId"))
    rates = drop_header_rows(catalog.read_delimited(spark, ratings_paths, RATINGS_DDL), "user_id", "userId")
    parquet_sink(movies, f"{base}/movies")
    parquet_sink(rates, f"{base}/ratings")
    return spark.read.parquet(f"{base}/movies")


def movie_genre_filter(spark: SparkSession, data_dir: str, required: Sequence[str] = ("Action", "Drama")) -> DataFrame:
    """Movies whose genre array holds every required genre exactly."""
    return relational.filter_array_contains(titles(spark, data_dir), "genres", list(required))


def perfect_ratings(spark: SparkSession, data_dir: str, value: float = 5.0) -> DataFrame:
    """Every rating equal to ``value``."""
    r = ratings(spark, data_dir)
    return r.where(F.col("rating") == F.lit(value).cast("decimal(2,1)")).select("movie_id", "rating")


def top_rated_action_movies(spark: SparkSession, data_dir: str, k: int = 11, genre: str = "Action") -> DataFrame:
    """The ``k`` highest individual ratings of movies in ``genre``, with title and genres.

    Ratings are first counted per (movie, rating) with a map-side-combined
    aggregate, so the join sees one row per movie and score, never a popular
    movie's millions of rows.  The best groups are then expanded back into
    individual ratings (at most ``k`` copies each) and the first ``k`` kept.
    """
    movies = (titles(spark, data_dir)
              .where(F.array_contains("genres", genre) & F.col("movie_id").rlike("^[+-]?[0-9]+$"))
              .select(F.col("movie_id").try_cast("bigint").alias("movie_id"), "title", "genres")
              .where(F.col("movie_id").isNotNull()))
    counted = (ratings(spark, data_dir).where(F.col("rating").isNotNull())
               .groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("_n")))
    joined = counted.join(movies, "movie_id")
    order = [F.col("rating").desc(), F.col("movie_id")]
    best_groups = joined.orderBy(*order).limit(k)
    expanded = best_groups.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.least(F.col("_n"), F.lit(k)))))
    best = ordering.top_k(expanded.drop("_n", "_copy"), order, k)
    return best.select("rank", "movie_id", "title", "rating", "genres")


def valid_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows with a full key and an integer ``rated_at`` (header rows fail the key test)."""
    r = read_table(spark, data_dir, "movie_ratings")
    r = r.where(F.col("rated_at").rlike("^[+-]?[0-9]+$") & F.col("rated_at").try_cast("bigint").isNotNull())
    return r.select("user_id", "movie_id", "rating", "rated_at")


RATING_KEY = ["user_id", "movie_id"]


def _rating_winner() -> list:
    # Latest rated_at first, then a present rating, then the greater rating; last, the text of equal times.
    return [F.col("rated_at").cast("bigint"), F.col("rating").isNotNull(), F.col("rating"), F.col("rated_at")]


def latest_rating_upsert(spark: SparkSession, data_dir: str, table: str | None = None, buckets: int = 16) -> DataFrame:
    """Merges rating rows into a table keyed by (user_id, movie_id); the latest rating wins.

    Rows with a NULL key part (header rows included) or a ``rated_at`` that is
    not an integer are rejected.  Among rows of one key the greatest
    ``rated_at`` wins, then the greater rating, a NULL rating losing.  The rows are merged into the keyed table in the
    folder ``table`` (a fresh one by default), which is returned; only its buckets that new rows touch are rewritten.
    """
    merged = catalog.merge_into_table(spark, table or fresh_dir(spark, "ratings-keyed"), valid_rating_rows(spark, data_dir),
                                      RATING_KEY, _rating_winner(), buckets)
    return merged.select("user_id", "movie_id", "rating", "rated_at")


def movie_also_liked(spark: SparkSession, data_dir: str, k: int = 10, least: float = 4.0) -> DataFrame:
    """For each movie the ``k`` others that most of its fans like too: ``(movie_id, rank, other_id, n_both, title)``.

    A user likes a movie whose current rating is at least ``least``.
    """
    likes = latest_rating_upsert(spark, data_dir).where(F.col("rating") >= least)
    best = (most_in_common(likes, "movie_id", "user_id", k)
            .withColumnsRenamed({"item": "movie_id", "other": "other_id", "n": "n_both"}))
    names = (read_table(spark, data_dir, "movie_titles").select(F.col("movie_id").alias("_id"), "title")
             .dropDuplicates(["_id"]))
    return (best.join(names, F.col("other_id").cast("string") == F.col("_id"), "left")
            .select("movie_id", "rank", "other_id", "n_both", "title"))


_TITLES_SQL = "SELECT movie_id, title, string_split(genres, '|') AS genres FROM movie_titles WHERE movie_id IS DISTINCT FROM 'movieId'"
_RATINGS_SQL = "SELECT * FROM movie_ratings WHERE user_id IS DISTINCT FROM 'userId'"

MOVIE_TABLES_LOAD_SQL = _TITLES_SQL

MOVIE_GENRE_FILTER_SQL = f"""
SELECT * FROM ({_TITLES_SQL}) WHERE list_contains(genres, 'Action') AND list_contains(genres, 'Drama')
"""

PERFECT_RATINGS_SQL = f"SELECT movie_id, rating FROM ({_RATINGS_SQL}) WHERE rating = 5.0"

TOP_RATED_ACTION_MOVIES_SQL = f"""
WITH j AS (SELECT r.movie_id, t.title, r.rating, t.genres
           FROM ({_RATINGS_SQL}) r JOIN ({_TITLES_SQL}) t
             ON regexp_full_match(t.movie_id, '[+-]?[0-9]+') AND TRY_CAST(t.movie_id AS BIGINT) = r.movie_id
           WHERE list_contains(t.genres, 'Action') AND r.rating IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY rating DESC, movie_id) AS INTEGER) AS rank, movie_id, title, rating, genres
FROM j ORDER BY rating DESC, movie_id LIMIT 11
"""

LATEST_RATING_UPSERT_SQL = """
WITH v AS (SELECT user_id, movie_id, rating, rated_at FROM movie_ratings
           WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND regexp_full_match(rated_at, '[+-]?[0-9]+')
             AND TRY_CAST(rated_at AS BIGINT) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                   ORDER BY CAST(rated_at AS BIGINT) DESC, rating IS NOT NULL DESC, rating DESC,
                                            rated_at DESC) AS rn
      FROM v)
SELECT user_id, movie_id, rating, rated_at FROM r WHERE rn = 1
"""

MOVIE_ALSO_LIKED_SQL = f"""
WITH l AS (SELECT user_id, movie_id FROM ({LATEST_RATING_UPSERT_SQL}) WHERE rating >= 4.0),
b AS (SELECT a.movie_id, o.movie_id AS other_id, count(*) AS n_both
      FROM l a JOIN l o ON a.user_id = o.user_id AND a.movie_id <> o.movie_id GROUP BY ALL),
r AS (SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY n_both DESC, other_id) AS INTEGER) AS rank,
             other_id, n_both FROM b)
SELECT r.*, t.title FROM r LEFT JOIN (SELECT DISTINCT movie_id, title FROM movie_titles) t
  ON t.movie_id = CAST(r.other_id AS VARCHAR) WHERE rank <= 10
"""
