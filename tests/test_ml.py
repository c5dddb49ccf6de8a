import math

import numpy as np
import pytest

from tessera.operators import ml
from tessera.plans import vehicles
from tessera.sources.tables import read_table


def test_naive_bayes_closed_form(spark):
    rows = [(0.0, 1, 2, 3), (0.0, 2, 0, 1), (1.0, 5, 5, 0), (1.0, 1, 1, 1), (1.0, 0, 0, 0)]
    df = spark.createDataFrame(rows, "label double, a int, b int, c int")
    got = {(r.label, r.term): r.log_prob for r in ml.naive_bayes_fit(df, ["a", "b", "c"]).collect()}
    assert math.isclose(got[(0.0, "prior")], math.log(2 / 5))
    assert math.isclose(got[(1.0, "prior")], math.log(3 / 5))
    # class 0: sums a=3, b=2, c=4, total 9; class 1: a=6, b=6, c=1, total 13
    assert math.isclose(got[(0.0, "a")], math.log(4 / 12))
    assert math.isclose(got[(1.0, "c")], math.log(2 / 16))
    pred = ml.naive_bayes_predict(df, ml.naive_bayes_fit(df, ["a", "b", "c"]).collect(), ["a", "b", "c"])
    assert pred.where("prediction IS NULL").count() == 0


def test_binary_metrics_by_hand(spark):
    # labels/predictions: TP=2, FN=1, FP=1, TN=3
    rows = [(1.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0), (0.0, 0.0), (0.0, 0.0)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    m = {r.metric: r.value for r in ml.binary_metrics(df).collect()}
    assert (m["n_1_1"], m["n_1_0"], m["n_0_1"], m["n_0_0"]) == (2, 1, 1, 3)
    assert math.isclose(m["accuracy"], 5 / 7)
    assert math.isclose(m["precision_1"], 2 / 3) and math.isclose(m["recall_1"], 2 / 3)
    f1_0 = 2 * 0.75 * 0.75 / 1.5
    assert math.isclose(m["weighted_f1"], (2 / 3 * 3 + f1_0 * 4) / 7)
    none = ml.binary_metrics(spark.createDataFrame([(0.0, 0.0)], "label double, prediction double"))
    assert {r.metric: r.value for r in none.collect()}["f1_1"] == 0.0


def test_nearest_center_ties_go_low(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 0.0), (3, 5.0, 5.0)], "id int, x double, y double")
    got = {r.id: (r.center, r.dist2) for r in ml.nearest_center(pts, ["x", "y"], [[0.0, 0.0], [2.0, 0.0], [0.0, 0.0]])
           .collect()}
    assert got == {1: (0, 0.0), 2: (0, 1.0), 3: (1, 34.0)}


def test_lloyd_matches_numpy(spark):
    rnd = np.random.default_rng(1)
    x = np.vstack([rnd.normal(0, 1, (40, 2)), rnd.normal(6, 1, (40, 2))])
    pts = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(x)], "id int, a double, b double")
    start = [list(x[0]), list(x[1]), [100.0, 100.0]]
    centers, counts, _ = ml.lloyd_kmeans(pts, ["a", "b"], start, tol=1e-12, max_iter=100)
    c = np.array(start)
    for _ in range(100):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        lab = d.argmin(1)
        new = np.array([x[lab == k].mean(0) if (lab == k).any() else c[k] for k in range(3)])
        moved = ((new - c) ** 2).sum()
        c = new
        if moved <= 1e-12:
            break
    assert np.allclose(np.array(centers), c)
    assert counts[2] == 0 and centers[2] == [100.0, 100.0]


def test_split_is_exact_and_reproducible(spark):
    df = spark.createDataFrame([(i, float(i % 2)) for i in range(1000)], "record_id long, label double")
    assert ml.train_test_split(df.limit(0), "record_id").count() == 0
    a = {r.record_id: r.split for r in ml.train_test_split(df, "record_id", 0.7, 5).collect()}
    b = {r.record_id: r.split for r in ml.train_test_split(df, "record_id", 0.7, 5).collect()}
    assert a == b
    assert abs(sum(v == "test" for v in a.values()) - 300) <= 1


def test_moving_centres_at_the_last_round_are_an_error(spark):
    points = spark.createDataFrame([(float(k * k),) for k in range(40)], "x double")
    with pytest.raises(RuntimeError):
        ml.lloyd_kmeans(points, ["x"], [[0.0], [1.0]], max_iter=2, stop_when_stable=True)


def test_residuals_come_from_a_near_least_squares_fit(spark, data_root):
    rows = vehicles.vehicle_regression_residuals(spark, f"{data_root}/sf0.1").toPandas()
    cars = read_table(spark, f"{data_root}/sf0.1", "vehicle_specs").select("spec_id", *vehicles.DIMENSIONS).toPandas()
    both = rows.merge(cars, on="spec_id")
    x = np.column_stack([np.ones(len(both)), both[vehicles.DIMENSIONS]])
    least = both["wheel_base"] - x @ np.linalg.lstsq(x, both["wheel_base"], rcond=None)[0]
    assert len(both) == len(rows) and abs(rows["residual"].mean()) < 1e-6
    assert np.sqrt((rows["residual"] ** 2).mean()) <= 1.1 * np.sqrt((least ** 2).mean())
