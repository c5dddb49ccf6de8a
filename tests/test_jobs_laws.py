"""Jobs without a SQL statement, checked by their laws on the smallest tables."""

from collections import Counter

from pyspark.sql import functions as F

from tessera.plans import census, trips, vehicles


def test_pagerank_sums_to_vertex_count(spark, sf_small):
    ranks = trips.station_pagerank(spark, sf_small).collect()
    n = trips.station_ids(spark, sf_small).count()
    assert len(ranks) == n
    assert abs(sum(r.pagerank for r in ranks) - n) < 1e-6


def test_label_propagation_labels_are_vertices(spark, sf_small):
    labels = trips.station_label_propagation(spark, sf_small).collect()
    ids = {r.id for r in trips.station_ids(spark, sf_small).collect()}
    assert {r.id for r in labels} == ids
    assert {r.label for r in labels} <= ids


def test_bfs_paths_are_shortest_and_end_at_small_stations(spark, sf_small):
    paths = trips.bfs_to_small_stations(spark, sf_small).collect()
    small = {r.station_id for r in spark.read.parquet(f"{sf_small}/dock_stations.parquet")
             .where(F.col("dockcount") < 15).collect()}
    edges = {(r.src, r.dst) for r in trips.station_graph_edges(spark, sf_small).collect()}
    assert len({tuple(r.path) for r in paths}) == len(paths)
    for r in paths:
        assert r.path[0] == 70 and r.path[-1] == r.target and r.target in small
        assert len(r.path) == r.hops + 1 and len(set(r.path)) == len(r.path)
        assert all((a, b) in edges for a, b in zip(r.path, r.path[1:]))
    assert len({r.hops for r in paths}) <= 1


def test_classifiers_beat_the_majority(spark, data_root):
    # Accuracy is measured on the largest tables: about 1,200 held-out rows.
    for job in (census.income_decision_tree, census.income_random_forest):
        rows = job(spark, f"{data_root}/sf0.1").collect()
        acc = sum(r.label == r.prediction for r in rows) / len(rows)
        share = Counter(r.label for r in rows).most_common(1)[0][1] / len(rows)
        assert acc >= 0.70 and acc > share


def test_kmeans_is_a_fixed_point(spark, sf_small, sf_mid):
    import numpy as np

    for data in (sf_small, sf_mid):
        pts, (centers, counts) = census.census_kmeans_model(spark, data)
        assert len(centers) == 2 and min(counts) > 0
        x = np.array([[float(r[f]) for f in census.CLUSTER_FEATURES] for r in pts.collect()])
        c = np.array(centers)
        lab = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1).argmin(1)
        for k in range(2):
            assert np.allclose(x[lab == k].mean(0), c[k], rtol=1e-6)
        rows = census.census_kmeans(spark, data).collect()
        assert len(rows) == len(x) and {r.cluster for r in rows} == {0, 1}


def test_vehicle_models_have_all_terms(spark, sf_small):
    assert {r.term for r in vehicles.vehicle_linear_regression(spark, sf_small).collect()} == \
        {"intercept", "length", "width", "height"}
    multi = vehicles.vehicle_logistic_multinomial(spark, sf_small).collect()
    intercepts = [r.value for r in multi if r.term == "intercept"]
    assert len(multi) == 8 and abs(sum(intercepts)) < 1e-9
    summary, residuals = vehicles.regression_summary(spark, sf_small)
    assert {"rmse", "r2", "iterations"} <= {r.metric for r in summary.collect()}
    assert residuals.count() > 0


def test_lloyd_job_matches_numpy(spark, sf_mid):
    import numpy as np

    pts = census._points(spark, sf_mid, census.FEATURES).orderBy("record_id").toPandas()
    x = pts[census.FEATURES].to_numpy(dtype=float)
    c = x[:10].copy()
    for _ in range(100):
        lab = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1).argmin(1)
        new = np.array([x[lab == k].mean(0) if (lab == k).any() else c[k] for k in range(10)])
        moved = ((new - c) ** 2).sum()
        c = new
        if moved <= 0.001:
            break
    counts = np.bincount(lab, minlength=10)
    got = census.census_lloyd_kmeans(spark, sf_mid).orderBy("center").collect()
    assert np.allclose([[r.age, r.education_num, r.hours_per_week] for r in got], c)
    assert [r.n_points for r in got] == list(counts)


def test_logistic_objective_is_near_the_best(spark, sf_mid):
    from tessera.operators import ml

    rows = vehicles._rows(spark, sf_mid)
    fitted = {r.term: r.value for r in vehicles.vehicle_logistic_binomial(spark, sf_mid).collect()}
    coef = [fitted[f] for f in vehicles.DIMENSIONS]
    obj = ml.logistic_objective(rows, vehicles.DIMENSIONS, "doors_label", coef, fitted["intercept"], 0.3, 0.8)
    best = ml.logistic(rows, vehicles.DIMENSIONS, "doors_label", "binomial", max_iter=1000)
    best_obj = ml.logistic_objective(rows, vehicles.DIMENSIONS, "doors_label", list(best.coefficients),
                                     best.intercept, 0.3, 0.8)
    assert obj <= best_obj * 1.01 + 1e-12


def test_pagerank_within_three_percent_of_fixed_point(spark, sf_mid):
    import numpy as np

    ids = sorted(r.id for r in trips.station_ids(spark, sf_mid).collect())
    idx = {v: i for i, v in enumerate(ids)}
    w = trips.graph.collapse(trips.station_graph_edges(spark, sf_mid)).collect()
    out = np.zeros(len(ids))
    for r in w:
        out[idx[r.src]] += r.w
    r_vec = np.ones(len(ids))
    for _ in range(1000):
        nxt = np.full(len(ids), 0.15)
        for e in w:
            nxt[idx[e.dst]] += 0.85 * r_vec[idx[e.src]] * e.w / out[idx[e.src]]
        if np.max(np.abs(nxt - r_vec)) < 1e-12:
            r_vec = nxt
            break
        r_vec = nxt
    fixed = r_vec * len(ids) / r_vec.sum()
    got = {r.id: r.pagerank for r in trips.station_pagerank(spark, sf_mid).collect()}
    assert all(abs(got[v] - fixed[idx[v]]) <= 0.03 * fixed[idx[v]] for v in ids)


def test_label_propagation_matches_brute_force_on_tables(spark, sf_small):
    ids = [r.id for r in trips.station_ids(spark, sf_small).collect()]
    edges = [(r.src, r.dst) for r in trips.station_graph_edges(spark, sf_small).collect() if r.src != r.dst]
    labels = {v: v for v in ids}
    for _ in range(5):
        votes = {v: Counter() for v in ids}
        for s, d in edges:
            votes[d][labels[s]] += 1
            votes[s][labels[d]] += 1
        labels = {v: (min(votes[v], key=lambda lab: (-votes[v][lab], lab)) if votes[v] else labels[v]) for v in ids}
    got = {r.id: r.label for r in trips.station_label_propagation(spark, sf_small).collect()}
    assert got == labels


def test_bfs_paths_match_brute_force_on_tables(spark, sf_small):
    from collections import deque

    stations = spark.read.parquet(f"{sf_small}/dock_stations.parquet").collect()
    small = {r.station_id for r in stations if r.dockcount < 15}
    adj = {}
    for r in trips.station_graph_edges(spark, sf_small).distinct().collect():
        adj.setdefault(r.src, set()).add(r.dst)
    dist, preds = {70: 0}, {70: []}
    q = deque([70])
    while q:
        u = q.popleft()
        for v in sorted(adj.get(u, ())):
            if v not in dist:
                dist[v] = dist[u] + 1
                preds[v] = [u]
                q.append(v)
            elif dist[v] == dist[u] + 1:
                preds[v].append(u)
    reached = [t for t in small if t in dist and dist[t] <= 10]
    want = set()
    if reached:
        d = min(dist[t] for t in reached)

        def paths(v):
            if v == 70:
                return [[70]]
            return [p + [v] for u in preds[v] for p in paths(u)]

        for t in reached:
            if dist[t] == d:
                want |= {tuple(p) for p in paths(t)}
    got = {tuple(r.path) for r in trips.bfs_to_small_stations(spark, sf_small).collect()}
    assert got == want
