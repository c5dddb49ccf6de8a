"""Model fitting and evaluation on Spark MLlib, plus closed-form models as aggregates.

Only model parameters, a handful of centres and per-class counts reach the
driver; data stays in DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Numeric columns as one ``features`` vector (doubles)."""
    cast = df.withColumns({f: F.col(f).cast("double") for f in features})
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(cast)


def train_test_split(df: DataFrame, key: str, train_share: float = 0.7, seed: int = 42) -> DataFrame:
    """Adds ``split`` ('train'/'test') by the order of a seeded hash of ``key``.

    Hashes fall into 65,536 ranges.  The first ranges that together hold
    ``round(train_share * n)`` rows are training rows, so the shares are exact
    but for the rows of one range.  The choice ignores labels and features, and
    the same seed always gives the same split.  Rows are labelled in the scan.
    """
    part = F.shiftright(F.xxhash64(F.lit(seed), F.col(key)), 48)
    # At most one row per range, however large the table is.
    filled = (df.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("until", F.sum("n").over(Window.orderBy("part"))))
    wanted = F.round(F.lit(train_share) * F.sum("n").over(Window.partitionBy()))
    last = filled.withColumn("wanted", wanted).where("until <= wanted").agg(F.max("part")).first()[0]
    return df.withColumn("split", F.when(part <= F.lit(last), "train").otherwise("test"))


def decision_tree(train: DataFrame, test: DataFrame, features: Sequence[str], label: str = "label",
                  max_depth: int = 5, max_bins: int = 32, seed: int = 42) -> DataFrame:
    """Fits a Gini decision tree on ``train``; returns ``test`` with ``prediction``."""
    model = DecisionTreeClassifier(featuresCol="features", labelCol=label, impurity="gini",
                                   maxDepth=max_depth, maxBins=max_bins, seed=seed).fit(assemble(train, features))
    return model.transform(assemble(test, features))


def random_forest(train: DataFrame, test: DataFrame, features: Sequence[str], label: str = "label",
                  trees: int = 20, max_depth: int = 5, seed: int = 42) -> DataFrame:
    """Fits a random forest on ``train``; returns ``test`` with ``prediction``."""
    model = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=trees,
                                   maxDepth=max_depth, seed=seed).fit(assemble(train, features))
    return model.transform(assemble(test, features))


def naive_bayes_fit(df: DataFrame, features: Sequence[str], label: str = "label",
                    smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes as aggregates: ``(label, term, log_prob)``.

    term 'prior' is log(n_c / n); each feature f has
    log((S_cf + smoothing) / (S_c + smoothing * |features|)).  Features must
    not be negative.  One grouped aggregate computes everything.
    """
    sums = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"), *[F.sum(F.col(f).cast("double")).alias(f)
                                                                  for f in features])
    # One row per class: the window over all rows sees only a handful of rows.
    sums = sums.withColumn("_total", F.sum("_n").over(Window.partitionBy()))
    total = F.col("_total")
    s_c = sum((F.col(f) for f in features), F.lit(0.0))
    k = float(len(features))
    terms = [F.struct(F.lit("prior").alias("term"), F.log(F.col("_n") / total).alias("log_prob"))]
    terms += [F.struct(F.lit(f).alias("term"),
                       F.log((F.col(f) + F.lit(smoothing)) / (s_c + F.lit(smoothing * k))).alias("log_prob"))
              for f in features]
    exploded = sums.select(F.col(label).cast("double").alias("label"), F.explode(F.array(*terms)).alias("t"))
    return exploded.select("label", "t.term", "t.log_prob")


def naive_bayes_predict(df: DataFrame, model_rows: list, features: Sequence[str]) -> DataFrame:
    """Adds ``prediction``: the class with the largest prior + sum x_f log p_cf (ties to the smaller)."""
    by_class: dict[float, dict[str, float]] = {}
    for r in model_rows:
        by_class.setdefault(float(r["label"]), {})[r["term"]] = float(r["log_prob"])
    classes = sorted(by_class)
    scores = [F.lit(by_class[c]["prior"]) + sum((F.col(f).cast("double") * F.lit(by_class[c][f]) for f in features),
                                                 F.lit(0.0)) for c in classes]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    pred: Column = F.lit(None)
    for c, s in reversed(list(zip(classes, scores))):
        pred = F.when(s == best, F.lit(c)).otherwise(pred)
    return df.withColumn("prediction", pred.cast("double"))


def binary_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(metric, value)`` rows for 0/1 labels.

    n_L_P counts, accuracy, precision/recall/F1 of each class, support-weighted
    F1 (the default metric of Spark's multiclass evaluator) and overall
    precision and recall (micro averages, equal to accuracy).  A metric whose
    divisor is 0 is 0.
    """
    lab, pr = F.col(label).cast("double"), F.col(prediction).cast("double")
    cells = {f"n_{a}_{b}": F.sum(((lab == a) & (pr == b)).cast("long")).cast("double")
             for a in (0, 1) for b in (0, 1)}
    counts = pred.agg(*[c.alias(n) for n, c in cells.items()])

    def div(a: Column, b: Column) -> Column:
        return F.when(b == 0, F.lit(0.0)).otherwise(a / b)

    n00, n01, n10, n11 = (F.col(x) for x in ("n_0_0", "n_0_1", "n_1_0", "n_1_1"))
    total = n00 + n01 + n10 + n11
    p1, r1 = div(n11, n11 + n01), div(n11, n11 + n10)
    p0, r0 = div(n00, n00 + n10), div(n00, n00 + n01)
    f1_1, f1_0 = div(2 * p1 * r1, p1 + r1), div(2 * p0 * r0, p0 + r0)
    metrics = {
        "n_0_0": n00, "n_0_1": n01, "n_1_0": n10, "n_1_1": n11,
        "accuracy": div(n00 + n11, total),
        "precision_1": p1, "recall_1": r1, "f1_1": f1_1,
        "precision_0": p0, "recall_0": r0, "f1_0": f1_0,
        "weighted_f1": div(f1_1 * (n10 + n11) + f1_0 * (n00 + n01), total),
        "precision_overall": div(n00 + n11, total), "recall_overall": div(n00 + n11, total),
        "f_measure_overall": div(n00 + n11, total),
    }
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("metric"), v.cast("double").alias("value"))
                                  for k, v in metrics.items()]))
    return counts.select(stacked.alias("m")).select("m.metric", "m.value")


def linear_regression(df: DataFrame, features: Sequence[str], label: str, max_iter: int = 10, reg: float = 0.3,
                      l1_ratio: float = 0.8):
    """Elastic-net linear regression with standardised features; returns the fitted model."""
    lr = LinearRegression(featuresCol="features", labelCol=label, maxIter=max_iter, regParam=reg,
                          elasticNetParam=l1_ratio, standardization=True)
    return lr.fit(assemble(df, features))


def coefficient_rows(model, features: Sequence[str]) -> list[tuple[str, float]]:
    return [("intercept", float(model.intercept))] + [(f, float(v)) for f, v in zip(features, model.coefficients)]


def logistic(df: DataFrame, features: Sequence[str], label: str, family: str = "binomial", max_iter: int = 10,
             reg: float = 0.3, l1_ratio: float = 0.8):
    """Elastic-net logistic regression (``binomial`` or ``multinomial``); returns the fitted model."""
    lr = LogisticRegression(featuresCol="features", labelCol=label, family=family, maxIter=max_iter,
                            regParam=reg, elasticNetParam=l1_ratio, standardization=True)
    return lr.fit(assemble(df, features))


def nearest_center(points: DataFrame, features: Sequence[str], centers: Sequence[Sequence[float]]) -> DataFrame:
    """Adds ``center`` (index of the closest centre, ties to the lowest) and ``dist2``.

    The centres travel as one constant array inside the plan (no join, no
    Python); being a single folded constant, they leave the generated code
    unchanged from one Lloyd round to the next.
    """
    table = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    x = F.array(*[F.col(f).cast("double") for f in features])
    dists = F.transform(table, lambda c: F.aggregate(
        F.zip_with(x, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v))
    return (points.withColumn("_d", dists)
            .withColumn("dist2", F.array_min("_d"))
            .withColumn("center", (F.array_position("_d", F.col("dist2")) - 1).cast("int"))
            .drop("_d"))


def lloyd_kmeans(points: DataFrame, features: Sequence[str], centers: Sequence[Sequence[float]],
                 tol: float = 0.001, max_iter: int = 100, stop_when_stable: bool = False):
    """Lloyd's iterations from ``centers``: assign, then move each centre to its points' mean.

    A centre without points stays.  Stops after the first round whose summed
    squared centre movement is at most ``tol`` (or whose assignment no longer
    moves any centre when ``stop_when_stable``), or after ``max_iter`` rounds.
    Returns ``(centers, counts, rounds)``; only k centres per round reach the
    driver.  With ``stop_when_stable``, centres that still move after
    ``max_iter`` rounds raise an error; movement within rounding is none.
    """
    cur = [list(map(float, c)) for c in centers]
    counts = [0] * len(cur)
    rounds = 0
    for rounds in range(1, max_iter + 1):
        assigned = nearest_center(points, features, cur)
        # Partial aggregation leaves at most k rows per task to shuffle.
        rows = assigned.groupBy("center").agg(F.count(F.lit(1)).alias("_n"),
                                              *[F.avg(F.col(f).cast("double")).alias(f) for f in features]).collect()
        new = [list(c) for c in cur]
        counts = [0] * len(cur)
        for r in rows:
            new[r["center"]] = [float(r[f]) for f in features]
            counts[r["center"]] = int(r["_n"])
        moved = sum((a - b) ** 2 for c0, c1 in zip(cur, new) for a, b in zip(c0, c1))
        cur = new
        rounding = 1e-24 * sum(v * v for c in cur for v in c)
        if moved <= (rounding if stop_when_stable else tol):
            return cur, counts, rounds
    if stop_when_stable:
        raise RuntimeError(f"centres still move after {max_iter} rounds")
    return cur, counts, rounds


def kmeans_fixed_point(points: DataFrame, features: Sequence[str], k: int = 2, seed: int = 1,
                       max_refine: int = 500):
    """MLlib k-means (``seed``), refined by Lloyd rounds to an exact fixed point.

    k-means|| starts first; when it yields fewer than ``k`` distinct centres or
    an empty cluster (possible with a few far outliers), random starts with the
    same seed are used instead.  Returns ``(centers, counts)``; every point's
    nearest centre is then its own.
    """
    vectors = assemble(points, features)
    for mode in ("k-means||", "random"):
        model = KMeans(k=k, seed=seed, featuresCol="features", maxIter=100, tol=0.0, initMode=mode).fit(vectors)
        start = [list(map(float, c)) for c in model.clusterCenters()]
        if len(start) < k:
            continue
        centers, counts, _ = lloyd_kmeans(points, features, start, max_iter=max_refine, stop_when_stable=True)
        if min(counts) > 0:
            return centers, counts
    raise RuntimeError(f"no start gave {k} clusters that all hold points")


def logistic_objective(df: DataFrame, features: Sequence[str], label: str, coefficients: Sequence[float],
                       intercept: float, reg: float, l1_ratio: float) -> float:
    """Penalised binomial objective: mean log-loss + reg * (l1 |w|_1 + (1 - l1)/2 |w|_2^2) on standardised w."""
    stds = df.agg(*[F.stddev_samp(F.col(f).cast("double")).alias(f) for f in features]).first()
    margin = F.lit(float(intercept)) + sum((F.col(f).cast("double") * F.lit(float(w)) for f, w in zip(features, coefficients)),
                                           F.lit(0.0))
    y = F.col(label).cast("double")
    loss = F.log1p(F.exp(-F.abs(margin))) + F.greatest(margin, F.lit(0.0)) - y * margin
    mean_loss = df.agg(F.avg(loss)).first()[0]
    scaled = [float(w) * float(stds[f] or 0.0) for f, w in zip(features, coefficients)]
    penalty = reg * (l1_ratio * sum(abs(w) for w in scaled) + (1 - l1_ratio) / 2 * sum(w * w for w in scaled))
    return float(mean_loss) + penalty if not math.isnan(mean_loss) else float("nan")
