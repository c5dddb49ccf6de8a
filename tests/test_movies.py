import os

from tessera.plans import movies


def _tables(spark, folder):
    # Made-up movie list and ratings, with header rows as the export carries them.
    titles = [("movieId", "title", "genres"), ("1", "Alpha (1990)", "Action|Drama"), ("2", "Beta (1991)", "Action"),
              ("x3", "Gamma (1992)", "Action"), ("4", "Delta (1993)", "action|Drama"), ("5", "Eps (1994)", "Drama")]
    spark.createDataFrame(titles, "movie_id string, title string, genres string").write.parquet(
        os.path.join(folder, "movie_titles.parquet"))
    rates = [("userId", None, None, "timestamp")] + [(f"u{i}", 2, "5.0", str(100 + i)) for i in range(20)]
    rates += [("u1", 1, "5.0", "1"), ("u2", 1, "4.5", "2"), ("u3", 4, "5.0", "3"), ("u4", 1, None, "4"),
              ("u5", 5, "5.0", "5"), ("u1", 1, "3.0", "0")]
    (spark.createDataFrame(rates, "user_id string, movie_id bigint, rating string, rated_at string")
     .selectExpr("user_id", "movie_id", "CAST(rating AS DECIMAL(2,1)) AS rating", "rated_at")
     .write.parquet(os.path.join(folder, "movie_ratings.parquet")))


def test_top_rated_expands_popular_groups(spark, scratch):
    _tables(spark, scratch)
    rows = movies.top_rated_action_movies(spark, scratch, k=11).collect()
    assert [r["rank"] for r in rows] == list(range(1, 12))
    assert [(r.movie_id, float(r.rating)) for r in rows] == [(1, 5.0)] + [(2, 5.0)] * 10
    assert rows[0].title == "Alpha (1990)" and list(rows[0].genres) == ["Action", "Drama"]
    small = movies.top_rated_action_movies(spark, scratch, k=30).collect()
    assert len(small) == 1 + 20 + 1 + 1 and [float(r.rating) for r in small][-2:] == [4.5, 3.0]


def test_genre_filter_and_upsert(spark, scratch):
    _tables(spark, scratch)
    assert [r.movie_id for r in movies.movie_genre_filter(spark, scratch).collect()] == ["1"]
    latest = {(r.user_id, r.movie_id): float(r.rating) if r.rating is not None else None
              for r in movies.latest_rating_upsert(spark, scratch).collect()}
    assert latest[("u1", 1)] == 5.0 and latest[("u4", 1)] is None and ("userId", None) not in latest
    assert len(movies.perfect_ratings(spark, scratch).collect()) == 23


def test_upsert_rerun_is_idempotent(spark, scratch):
    _tables(spark, scratch)
    table = os.path.join(scratch, "ratings")
    first = [tuple(r) for r in movies.latest_rating_upsert(spark, scratch, table).collect()]
    second = [tuple(r) for r in movies.latest_rating_upsert(spark, scratch, table).collect()]
    assert sorted(first, key=str) == sorted(second, key=str) and len({r[:2] for r in second}) == len(second)
