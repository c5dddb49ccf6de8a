"""Income classification and clustering jobs over ``census_income``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ml
from tessera.sources.tables import read_table

FEATURES = ["age", "education_num", "hours_per_week"]
CLUSTER_FEATURES = ["age", "education_num", "hours_per_week", "capital_gain", "capital_loss"]
SPLIT_SEED = 42


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a usable label ('<=50K' -> 0.0, '>50K' -> 1.0 after trimming) and all features."""
    df = read_table(spark, data_dir, "census_income")
    income = F.trim(F.col("income"))
    label = F.when(income == "<=50K", F.lit(0.0)).when(income == ">50K", F.lit(1.0))
    out = df.select("record_id", *FEATURES, label.alias("label")).where(F.col("label").isNotNull())
    for f in FEATURES:
        out = out.where(F.col(f).isNotNull())
    return out


def split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Labelled rows with ``split`` = 'train' (70%) or 'test' (30%), reproducible by ``seed``."""
    return ml.train_test_split(labelled(spark, data_dir), "record_id", 0.7, seed)


def income_train_test_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    return split(spark, data_dir, seed).select("record_id", "split")


def _parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    s = split(spark, data_dir)
    return s.where(F.col("split") == "train"), s.where(F.col("split") == "test")


def income_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by a decision tree (Gini, depth 5, 32 bins) fitted on the training rows."""
    train, test = _parts(spark, data_dir)
    return ml.decision_tree(train, test, FEATURES).select("record_id", "label", "prediction")


def income_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by a 20-tree random forest (depth 5) fitted on the training rows."""
    train, test = _parts(spark, data_dir)
    return ml.random_forest(train, test, FEATURES).select("record_id", "label", "prediction")


def income_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes log-probabilities per (label, term), fitted on all labelled rows."""
    return ml.naive_bayes_fit(labelled(spark, data_dir), FEATURES)


def naive_bayes_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics of naive Bayes: fitted on the 70% part, scored on the 30% part."""
    train, test = _parts(spark, data_dir)
    model = ml.naive_bayes_fit(train, FEATURES).collect()
    return ml.binary_metrics(ml.naive_bayes_predict(test, model, FEATURES))


def classifier_report(pred: DataFrame) -> DataFrame:
    """Confusion counts and per-class and overall metrics of a prediction table."""
    return ml.binary_metrics(pred)


def income_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the rule 'schooling of 13 years or more means high income' on all labelled rows."""
    pred = labelled(spark, data_dir).withColumn(
        "prediction", F.when(F.col("education_num") >= 13, 1.0).otherwise(0.0))
    wanted = ["n_0_0", "n_0_1", "n_1_0", "n_1_1", "accuracy", "precision_1", "recall_1", "f1_1", "weighted_f1"]
    return ml.binary_metrics(pred).where(F.col("metric").isin(wanted))


def _points(spark: SparkSession, data_dir: str, features: list[str]) -> DataFrame:
    df = read_table(spark, data_dir, "census_income").select("record_id", *features)
    for f in features:
        df = df.where(F.col(f).isNotNull())
    return df


def _first_centers(points: DataFrame, features: list[str], k: int = 10) -> list[list[float]]:
    """The points of the ``k`` smallest record ids, in id order (k rows reach the driver)."""
    rows = points.orderBy("record_id").limit(k).collect()
    return [[float(r[f]) for f in features] for r in rows]


def census_nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point's closest of the ten starting centres, with the squared distance."""
    pts = _points(spark, data_dir, FEATURES)
    centers = _first_centers(pts, FEATURES)
    return ml.nearest_center(pts, FEATURES, centers).select("record_id", "center", "dist2")


def census_lloyd_kmeans(spark: SparkSession, data_dir: str, tol: float = 0.001, max_iter: int = 100) -> DataFrame:
    """Lloyd's k-means from the ten starting centres; one row per final centre."""
    pts = _points(spark, data_dir, FEATURES).persist()
    try:
        centers, counts, _ = ml.lloyd_kmeans(pts, FEATURES, _first_centers(pts, FEATURES), tol, max_iter)
    finally:
        pts.unpersist()
    rows = [(i, *c, n) for i, (c, n) in enumerate(zip(centers, counts))]
    return spark.createDataFrame(rows, "center int, age double, education_num double, hours_per_week double, "
                                       "n_points bigint")


def census_kmeans_model(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 1):
    """Two-cluster k-means centres and sizes over the five numeric columns."""
    pts = _points(spark, data_dir, CLUSTER_FEATURES).persist()
    return pts, ml.kmeans_fixed_point(pts, CLUSTER_FEATURES, k, seed)


def census_kmeans(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 1) -> DataFrame:
    """Each row's cluster under two-cluster k-means (a fixed point of Lloyd's rule)."""
    pts, (centers, _) = census_kmeans_model(spark, data_dir, k, seed)
    pts.unpersist()
    return ml.nearest_center(pts, CLUSTER_FEATURES, centers).select("record_id", F.col("center").alias("cluster"))


_LABELLED_SQL = """
SELECT record_id, CAST(age AS DOUBLE) AS age, CAST(education_num AS DOUBLE) AS education_num,
       CAST(hours_per_week AS DOUBLE) AS hours_per_week,
       CASE trim(income) WHEN '<=50K' THEN 0.0 WHEN '>50K' THEN 1.0 END AS label
FROM census_income
WHERE trim(income) IN ('<=50K', '>50K') AND age IS NOT NULL AND education_num IS NOT NULL
  AND hours_per_week IS NOT NULL
"""

INCOME_NAIVE_BAYES_SQL = f"""
WITH l AS ({_LABELLED_SQL}),
s AS (SELECT label, count(*) AS n, sum(age) AS a, sum(education_num) AS e, sum(hours_per_week) AS h FROM l GROUP BY 1),
t AS (SELECT sum(n) AS total FROM s)
SELECT label, 'prior' AS term, ln(n / total) AS log_prob FROM s, t
UNION ALL SELECT label, 'age', ln((a + 1) / (a + e + h + 3)) FROM s
UNION ALL SELECT label, 'education_num', ln((e + 1) / (a + e + h + 3)) FROM s
UNION ALL SELECT label, 'hours_per_week', ln((h + 1) / (a + e + h + 3)) FROM s
"""

INCOME_CLASSIFIER_METRICS_SQL = f"""
WITH p AS (SELECT label, CASE WHEN education_num >= 13 THEN 1.0 ELSE 0.0 END AS pred FROM ({_LABELLED_SQL})),
c AS (SELECT CAST(sum(CASE WHEN label = 0 AND pred = 0 THEN 1 ELSE 0 END) AS DOUBLE) AS n00,
             CAST(sum(CASE WHEN label = 0 AND pred = 1 THEN 1 ELSE 0 END) AS DOUBLE) AS n01,
             CAST(sum(CASE WHEN label = 1 AND pred = 0 THEN 1 ELSE 0 END) AS DOUBLE) AS n10,
             CAST(sum(CASE WHEN label = 1 AND pred = 1 THEN 1 ELSE 0 END) AS DOUBLE) AS n11 FROM p),
m AS (SELECT *, CASE WHEN n11 + n01 = 0 THEN 0 ELSE n11 / (n11 + n01) END AS p1,
               CASE WHEN n11 + n10 = 0 THEN 0 ELSE n11 / (n11 + n10) END AS r1,
               CASE WHEN n00 + n10 = 0 THEN 0 ELSE n00 / (n00 + n10) END AS p0,
               CASE WHEN n00 + n01 = 0 THEN 0 ELSE n00 / (n00 + n01) END AS r0 FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
               CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
               n00 + n01 + n10 + n11 AS tot FROM m)
SELECT metric, value FROM f, LATERAL (VALUES ('n_0_0', n00), ('n_0_1', n01), ('n_1_0', n10), ('n_1_1', n11),
  ('accuracy', CASE WHEN tot = 0 THEN 0 ELSE (n00 + n11) / tot END), ('precision_1', p1), ('recall_1', r1),
  ('f1_1', f1), ('weighted_f1', CASE WHEN tot = 0 THEN 0 ELSE (f1 * (n10 + n11) + f0 * (n00 + n01)) / tot END))
  AS v(metric, value)
"""

CENSUS_NEAREST_CENTER_SQL = """
WITH p AS (SELECT record_id, CAST(age AS DOUBLE) AS x0, CAST(education_num AS DOUBLE) AS x1,
                  CAST(hours_per_week AS DOUBLE) AS x2 FROM census_income
           WHERE age IS NOT NULL AND education_num IS NOT NULL AND hours_per_week IS NOT NULL),
c AS (SELECT row_number() OVER (ORDER BY record_id) - 1 AS center, x0, x1, x2 FROM (
        SELECT * FROM p ORDER BY record_id LIMIT 10)),
d AS (SELECT p.record_id, c.center, (p.x0 - c.x0) ^ 2 + (p.x1 - c.x1) ^ 2 + (p.x2 - c.x2) ^ 2 AS dist2 FROM p, c),
r AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY dist2, center) AS rn FROM d)
SELECT record_id, CAST(center AS INTEGER) AS center, dist2 FROM r WHERE rn = 1
"""


def income_decision_tree_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, per-class and overall metrics and weighted F1 of the decision tree."""
    return ml.binary_metrics(income_decision_tree(spark, data_dir))


def income_random_forest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, per-class and overall metrics and weighted F1 of the random forest."""
    return ml.binary_metrics(income_random_forest(spark, data_dir))


def census_kmeans_centers(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 1) -> DataFrame:
    """Centres and sizes of the two-cluster k-means over the five numeric columns."""
    pts, (centers, counts) = census_kmeans_model(spark, data_dir, k, seed)
    pts.unpersist()
    rows = [(i, *c, n) for i, (c, n) in enumerate(zip(centers, counts))]
    cols = ", ".join(f"{f} double" for f in CLUSTER_FEATURES)
    return spark.createDataFrame(rows, f"cluster int, {cols}, n_points bigint")
