import itertools
import random
from collections import Counter, deque

import numpy as np
import pytest

from tessera.operators import graph


def _random_graph(seed=11, n=14, m=60):
    rnd = random.Random(seed)
    verts = list(range(1, n + 1))
    edges = [(rnd.choice(verts), rnd.choice(verts)) for _ in range(m)]
    edges += [(1, 2), (2, 3), (3, 1), (1, 2), (4, 4), (4, 4), (4, 5), (5, 4), (6, 6), (7, 7), (7, 8)]
    edges.append((99, 1))  # an endpoint that is not a vertex
    return verts, edges


def _frames(spark, verts, edges):
    v = spark.createDataFrame([(x,) for x in verts], "id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    return v, graph.edges_between_vertices(e, v)


def test_degrees_sum_to_edge_counts(spark):
    verts, edges = _random_graph()
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    assert sum(r.in_degree for r in graph.in_degrees(e).collect()) == len(edges)
    assert sum(r.out_degree for r in graph.out_degrees(e).collect()) == len(edges)
    assert sum(r.degree for r in graph.degrees(e).collect()) == 2 * len(edges)


def test_three_cycles_brute_force(spark):
    verts, edges = _random_graph()
    v, e = _frames(spark, verts, edges)
    got = {(r.a, r.b, r.c): r.matches for r in graph.three_cycles(graph.collapse(e)).collect()}
    w = Counter((s, d) for s, d in edges if s in verts and d in verts)
    want = {}
    for a, b, c in itertools.product(verts, repeat=3):
        prod = w[(a, b)] * w[(b, c)] * w[(c, a)]
        if prod:
            want[(a, b, c)] = prod
    assert got == want


def test_triangles_brute_force(spark):
    verts, edges = _random_graph(seed=4, n=12, m=50)
    v, e = _frames(spark, verts, edges)
    got = {r.id: r.triangles for r in graph.triangle_counts(v, e).collect()}
    und = {frozenset(p) for p in edges if p[0] != p[1] and p[0] in verts and p[1] in verts}
    want = {x: 0 for x in verts}
    for a, b, c in itertools.combinations(verts, 3):
        if {frozenset((a, b)), frozenset((b, c)), frozenset((a, c))} <= und:
            for x in (a, b, c):
                want[x] += 1
    assert got == want


def test_reachability_small_digraph(spark):
    adj = {1: [2, 4, 6], 2: [1, 3, 5], 3: [5, 6], 4: [1, 4], 5: [6], 6: [1, 3, 4]}
    e = spark.createDataFrame([(s, d) for s, ds in adj.items() for d in ds], "src bigint, dst bigint")
    seeds = spark.createDataFrame([(s, s) for s in adj], "root bigint, id bigint")
    found = graph.frontier_search(e, seeds).collect()
    assert len(found) == 36
    hops = {(r.root, r.id): r.hops for r in found}
    assert hops[(1, 1)] == 0 and hops[(1, 5)] == 2 and hops[(5, 2)] == 3


def test_pagerank_matches_power_iteration(spark):
    verts, edges = _random_graph(seed=2)
    v, e = _frames(spark, verts, edges)
    got = {r.id: r.pagerank for r in graph.pagerank(v, graph.collapse(e), 0.15, 1e-9).collect()}
    idx = {x: i for i, x in enumerate(verts)}
    inner = [(s, d) for s, d in edges if s in idx and d in idx]
    out = Counter(s for s, _ in inner)
    r = np.ones(len(verts))
    for _ in range(500):
        nxt = np.full(len(verts), 0.15)
        for s, d in inner:
            nxt[idx[d]] += 0.85 * r[idx[s]] / out[s]
        r = nxt
    r = r * len(verts) / r.sum()
    assert all(abs(got[x] - r[idx[x]]) < 1e-6 for x in verts)
    assert abs(sum(got.values()) - len(verts)) < 1e-9


def test_label_propagation_brute_force(spark):
    verts, edges = _random_graph(seed=9, n=10, m=25)
    verts = verts + [50]  # an isolated vertex keeps its label
    v, e = _frames(spark, verts, edges)
    got = {r.id: r.label for r in graph.label_propagation(v, e, 5).collect()}
    labels = {x: x for x in verts}
    inner = [(s, d) for s, d in edges if s in labels and d in labels and s != d]
    for _ in range(5):
        votes = {x: Counter() for x in verts}
        for s, d in inner:
            votes[d][labels[s]] += 1
            votes[s][labels[d]] += 1
        labels = {x: (min(votes[x], key=lambda lab: (-votes[x][lab], lab)) if votes[x] else labels[x]) for x in verts}
    assert got == labels


def test_all_shortest_paths_to_targets(spark):
    edges = [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (2, 6), (6, 5), (5, 7), (2, 2)]
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    targets = spark.createDataFrame([(5,), (7,)], "id bigint")
    got = sorted((r.target, r.hops, tuple(r.path)) for r in graph.shortest_paths_to_targets(e, 1, targets).collect())
    assert got == [(5, 3, (1, 2, 4, 5)), (5, 3, (1, 2, 6, 5)), (5, 3, (1, 3, 4, 5))]
    src_is_target = graph.shortest_paths_to_targets(e, 5, targets).collect()
    assert [(r.target, r.hops, list(r.path)) for r in src_is_target] == [(5, 0, [5])]
    none = graph.shortest_paths_to_targets(e, 7, spark.createDataFrame([(1,)], "id bigint"), max_hops=10)
    assert none.count() == 0


def _bfs(adj, s):
    dist = {s: 0}
    q = deque([s])
    while q:
        u = q.popleft()
        for w in adj.get(u, []):
            if w not in dist:
                dist[w] = dist[u] + 1
                q.append(w)
    return dist


def test_landmark_hops_match_bfs(spark):
    verts, edges = _random_graph(seed=21, n=15, m=30)
    v, e = _frames(spark, verts, edges)
    rev = e.selectExpr("dst AS src", "src AS dst")
    seeds = spark.createDataFrame([(1, 1), (7, 7)], "root bigint, id bigint")
    got = {(r.id, r.root): r.hops for r in graph.frontier_search(rev, seeds).collect()}
    radj = {}
    for s, d in edges:
        if s in verts and d in verts:
            radj.setdefault(d, []).append(s)
    want = {(x, L): h for L in (1, 7) for x, h in _bfs(radj, L).items()}
    assert got == want


def test_shortest_paths_from_several_sources(spark):
    edges = [(1, 3), (2, 3), (3, 4), (2, 5), (5, 4), (6, 4)]
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    sources = spark.createDataFrame([(1,), (2,)], "id bigint")
    targets = spark.createDataFrame([(4,)], "id bigint")
    got = sorted(tuple(r.path) for r in graph.shortest_paths_to_targets(e, sources, targets).collect())
    assert got == [(1, 3, 4), (2, 3, 4), (2, 5, 4)]


def test_distances_as_map(spark):
    rows = spark.createDataFrame([(1, 70, 2), (1, 5, 0), (2, 70, 1)], "id bigint, landmark bigint, hops int")
    got = {r.id: dict(r.distances) for r in graph.distances_as_map(rows).collect()}
    assert got == {1: {70: 2, 5: 0}, 2: {70: 1}}


def test_unfinished_ranks_are_an_error(spark):
    vertices = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    weights = spark.createDataFrame([(1, 2, 1), (2, 1, 1), (3, 1, 1)], "src long, dst long, w long")
    with pytest.raises(RuntimeError):
        graph.pagerank(vertices, weights, tol=1e-12, max_iter=2)


def test_long_path_is_searched_to_its_end(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(20)], "src long, dst long")
    found = graph.frontier_search(edges, spark.createDataFrame([(0, 0)], "root long, id long"))
    assert sorted((r["id"], r["hops"]) for r in found.collect()) == [(k, k) for k in range(21)]
