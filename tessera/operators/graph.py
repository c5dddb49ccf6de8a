"""Graph analytics as DataFrame joins and aggregations.

A graph is two DataFrames: ``vertices(id, ...)`` and ``edges(src, dst, ...)``.
Parallel edges are first collapsed to ``(src, dst, w)`` weights with a
map-side-combined aggregate, so the iterative algorithms below work on at most
one row per connected ordered pair, whatever the number of raw edges.

Iterative algorithms (frontier searches, PageRank, label propagation) run a
driver loop over DataFrames.  Each round's state is checkpointed in the shared
folder, which keeps plans flat and lets a lost executor recompute only the last
round.  Only one number per round (a count or a largest change) reaches the
driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame


def graph_build(vertices: DataFrame, edges: DataFrame, id_col: str, src_col: str, dst_col: str) -> Graph:
    """A graph from two tables: vertex ids renamed to ``id``, edge ends to ``src`` and ``dst``.

    Other columns are kept; ids may be any orderable type (numbers or names).
    """
    v = vertices.withColumnRenamed(id_col, "id")
    e = edges.withColumnRenamed(src_col, "src").withColumnRenamed(dst_col, "dst")
    return Graph(v, e)


def edge_weights(weights: DataFrame) -> DataFrame:
    """PageRank edge weights: ``(src, dst, w, weight)`` with weight = 1 / outdeg(src)."""
    out = weights.groupBy("src").agg(F.sum("w").alias("_out"))
    return weights.join(out, "src").select("src", "dst", "w", (F.lit(1.0) / F.col("_out")).alias("weight"))


def top_routes(edges: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent (src, dst) pairs, ties by src then dst."""
    from tessera.operators.ordering import top_k

    pairs = collapse(edges).withColumnRenamed("w", "n_trips")
    return top_k(pairs, [F.col("n_trips").desc(), F.col("src"), F.col("dst")], k)


def degree_ratio(edges: DataFrame, k: int) -> DataFrame:
    """The ``k`` vertices with the highest in/out degree ratio among those with both."""
    from tessera.operators.ordering import top_k

    both = both_degrees(edges).where("in_degree > 0 and out_degree > 0")
    ratio = both.withColumn("degree_ratio", F.col("in_degree") / F.col("out_degree"))
    return top_k(ratio, [F.col("degree_ratio").desc(), F.col("id")], k)


def cut(df: DataFrame) -> DataFrame:
    """Materialises ``df`` as a reliable checkpoint in the shared folder."""
    return checkpoint(df)


def edges_between_vertices(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges whose two endpoints are both vertex ids (two semi-joins)."""
    ids = vertices.select("id").distinct()
    return (edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))


def collapse(edges: DataFrame) -> DataFrame:
    """``(src, dst, w)``: number of parallel edges per ordered pair."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))


def in_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def both_degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_degree, out_degree)`` of every end of an edge, counted in one pass."""
    ends = F.explode(F.array(F.struct(F.col("dst").alias("id"), F.lit(1).alias("into")),
                             F.struct(F.col("src").alias("id"), F.lit(0).alias("into"))))
    return (edges.select(ends.alias("end")).groupBy("end.id")
            .agg(F.sum("end.into").alias("in_degree"), F.sum(1 - F.col("end.into")).alias("out_degree")))


def degrees(edges: DataFrame) -> DataFrame:
    """In plus out degree; a self-loop counts twice."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def _degree_oriented(pairs: DataFrame) -> DataFrame:
    """Undirected loop-free pairs ``(u, v)`` oriented ``(x, y)`` from lower to higher (degree, id)."""
    deg = (pairs.select(F.explode(F.array("u", "v")).alias("id"))
           .groupBy("id").agg(F.count(F.lit(1)).alias("deg")))
    ranked = (pairs.join(deg.select(F.col("id").alias("u"), F.col("deg").alias("du")), "u")
              .join(deg.select(F.col("id").alias("v"), F.col("deg").alias("dv")), "v"))
    low_first = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    return ranked.select(F.when(low_first, F.col("u")).otherwise(F.col("v")).alias("x"),
                         F.when(low_first, F.col("v")).otherwise(F.col("u")).alias("y"))


def three_cycles(weights: DataFrame) -> DataFrame:
    """Every directed 3-cycle a->b->c->a over collapsed weights, with ``matches`` = product.

    Vertices may repeat through self-loops and each rotation is its own row.
    Cycles on three distinct vertices are found once, from their vertex of
    lowest (degree, id): only pairs of higher-ranked neighbours are joined, so
    the candidate count is O(m^1.5) however large a hub is.  Cycles through a
    self-loop are a loop joined with a 2-cycle (or three times the same loop).
    """
    w = cut(weights.where(F.col("w") > 0).select("src", "dst", "w"))
    pairs = (w.where(F.col("src") != F.col("dst"))
             .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct())
    oriented = _degree_oriented(pairs)
    wedges = (oriented.select("x", F.col("y").alias("p")).join(oriented.select("x", F.col("y").alias("q")), "x")
              .where(F.col("p") != F.col("q")))

    def weight(a: str, b: str, name: str) -> DataFrame:
        return w.select(F.col("src").alias(a), F.col("dst").alias(b), F.col("w").alias(name))

    # x -> p -> q -> x, with p, q ranked above x (both directions come from ordered wedges).
    distinct = (wedges.join(weight("x", "p", "w1"), ["x", "p"])
                .join(weight("p", "q", "w2"), ["p", "q"])
                .join(weight("q", "x", "w3"), ["q", "x"])
                .select("x", "p", "q", (F.col("w1") * F.col("w2") * F.col("w3")).alias("matches")))
    loops = w.where(F.col("src") == F.col("dst")).select(F.col("src").alias("a"), F.col("w").alias("wl"))
    two_cycles = (weight("a", "c", "w_ac").where(F.col("a") != F.col("c"))
                  .join(weight("c", "a", "w_ca"), ["a", "c"]))
    # a -> a -> c -> a: a loop at a and a 2-cycle between a and c.
    with_loop = loops.join(two_cycles, "a").select(
        F.col("a").alias("x"), F.col("a").alias("p"), F.col("c").alias("q"),
        (F.col("wl") * F.col("w_ac") * F.col("w_ca")).alias("matches"))
    all_loop = loops.select(F.col("a").alias("x"), F.col("a").alias("p"), F.col("a").alias("q"),
                            (F.col("wl") * F.col("wl") * F.col("wl")).alias("matches"))
    base = distinct.unionByName(with_loop)
    rotations = F.explode(F.array(
        F.struct(F.col("x").alias("a"), F.col("p").alias("b"), F.col("q").alias("c")),
        F.struct(F.col("p").alias("a"), F.col("q").alias("b"), F.col("x").alias("c")),
        F.struct(F.col("q").alias("a"), F.col("x").alias("b"), F.col("p").alias("c"))))
    rotated = base.select(rotations.alias("r"), "matches").select("r.a", "r.b", "r.c", "matches")
    return rotated.unionByName(all_loop.select(F.col("x").alias("a"), F.col("p").alias("b"),
                                               F.col("q").alias("c"), "matches"))


def triangle_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Undirected triangles through each vertex, zeros included.

    Loops and parallel edges are ignored.  Each undirected edge is oriented from
    the endpoint of lower (degree, id) to the higher one; wedges are built only
    from a vertex's higher-ranked neighbours, which bounds the wedge count by
    O(m^1.5) even around hub vertices, and each triangle is found once.
    """
    und = cut(edges.where(F.col("src") != F.col("dst"))
              .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct())
    oriented = _degree_oriented(und)
    wedges = (oriented.select("x", F.col("y").alias("y1")).join(oriented.select("x", F.col("y").alias("y2")), "x")
              .where(F.col("y1") < F.col("y2")))
    closing = (oriented.select(F.col("x").alias("y1"), F.col("y").alias("y2"))
               .unionByName(oriented.select(F.col("y").alias("y1"), F.col("x").alias("y2"))))
    tri = wedges.join(closing, ["y1", "y2"], "left_semi")
    per_vertex = (tri.select(F.explode(F.array("x", "y1", "y2")).alias("id"))
                  .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    return (vertices.select("id").distinct().join(per_vertex, "id", "left")
            .select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


#: Levels of a search that are kept as tables of their own.
MERGE_EVERY = 16


def frontier_search(adjacency: DataFrame, seeds: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Multi-source breadth-first search: ``(root, id, hops)`` for every reached vertex.

    ``adjacency`` is ``(src, dst)``, distinct; ``seeds`` is ``(root, id)`` at hop 0.
    Each round joins the frontier to the adjacency and removes pairs already
    visited (anti-join), so every (root, vertex) pair is expanded once.  Each
    level is checkpointed; every ``MERGE_EVERY`` levels they become one table,
    so that plans stay small in graphs of any diameter.
    """
    adj = cut(adjacency.select("src", "dst").distinct())
    levels = [cut(seeds.select("root", "id").distinct().withColumn("hops", F.lit(0)))]
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        frontier = levels[-1]
        step = (frontier.join(adj, frontier["id"] == adj["src"])
                .select("root", F.col("dst").alias("id")).distinct()
                .join(_union([lv.select("root", "id") for lv in levels]), ["root", "id"], "left_anti")
                .withColumn("hops", F.lit(hop)))
        step = cut(step)
        if step.isEmpty():
            break
        if len(levels) > MERGE_EVERY:
            levels = [cut(_union(levels))]
        levels.append(step)
    return _union(levels)


def distances_as_map(found: DataFrame, key: str = "id", landmark: str = "landmark", hops: str = "hops",
                     name: str = "distances") -> DataFrame:
    """Long ``(id, landmark, hops)`` rows as one ``map<landmark, hops>`` per vertex.

    Each map holds at most one entry per landmark, so its size is bounded by
    the landmark count, not by the graph.
    """
    return found.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct(landmark, hops))).alias(name))


def pagerank(vertices: DataFrame, weights: DataFrame, reset: float = 0.15, tol: float = 0.01,
             max_iter: int = 200) -> DataFrame:
    """PageRank ``(id, pagerank)``: r(v) = reset + (1 - reset) * sum r(u) w(u,v) / outdeg(u).

    Ranks start at 1 and update together until no rank changes by ``tol`` or
    more; rank from vertices without out-edges is lost.  The result is scaled
    so that ranks sum to the number of vertices.  Ranks that still change after
    ``max_iter`` rounds raise an error.
    """
    ids = vertices.select("id").distinct()
    out = weights.groupBy("src").agg(F.sum("w").alias("_out"))
    share = cut(weights.join(out, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("_share")))
    ranks = cut(ids.withColumn("r", F.lit(1.0)))
    for _ in range(max_iter):
        incoming = (share.join(ranks.withColumnRenamed("id", "src"), "src")
                    .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("r") * F.col("_share")).alias("_in")))
        # New and old rank side by side in one checkpoint; the change is then a scan.
        step = cut(ids.join(incoming, "id", "left").join(ranks.withColumnRenamed("r", "_old"), "id")
                   .select("id", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("_in", F.lit(0.0))).alias("r"),
                           "_old"))
        change = step.agg(F.max(F.abs(F.col("r") - F.col("_old")))).first()[0]
        ranks = step.select("id", "r")
        if change is None or change < tol:
            return _scale(ranks)
    raise RuntimeError(f"ranks still change by {change} after {max_iter} rounds")


def _scale(ranks: DataFrame) -> DataFrame:
    """Scales ranks to sum to the vertex count (one aggregate row reaches the driver)."""
    stats = ranks.agg(F.sum("r").alias("s"), F.count(F.lit(1)).alias("n")).first()
    if not stats["n"]:
        return ranks.select("id", F.col("r").alias("pagerank"))
    factor = float(stats["n"]) / float(stats["s"])
    return ranks.select("id", (F.col("r") * F.lit(factor)).alias("pagerank"))


def label_propagation(vertices: DataFrame, edges: DataFrame, rounds: int = 5) -> DataFrame:
    """Community labels ``(id, label)`` after ``rounds`` synchronous rounds.

    Each vertex takes the label most frequent among its neighbours' labels; an
    edge counts once for each end, parallel edges each count, loops are
    dropped, ties go to the smallest label; isolated vertices keep theirs.
    """
    ids = vertices.select("id").distinct()
    e = edges.where(F.col("src") != F.col("dst"))
    votes = (e.select(F.col("dst").alias("id"), F.col("src").alias("nbr"))
             .unionByName(e.select(F.col("src").alias("id"), F.col("dst").alias("nbr")))
             .groupBy("id", "nbr").agg(F.count(F.lit(1)).alias("w")))
    votes = cut(votes)
    labels = cut(ids.withColumn("label", F.col("id")))
    for _ in range(rounds):
        tally = (votes.join(labels.select(F.col("id").alias("nbr"), "label"), "nbr")
                 .groupBy("id", "label").agg(F.sum("w").alias("n")))
        best = tally.groupBy("id").agg(F.max_by("label", F.struct(F.col("n"), -F.col("label"))).alias("_new"))
        labels = cut(labels.join(best, "id", "left")
                     .select("id", F.coalesce("_new", "label").alias("label")))
    return labels


def shortest_paths_to_targets(adjacency: DataFrame, source, targets: DataFrame, max_hops: int = 10) -> DataFrame:
    """All shortest paths from ``source`` to the nearest targets: ``(target, hops, path)``.

    ``source`` is one vertex id or a DataFrame of ids (column ``id``); with
    several sources, paths start at any of them and "nearest" is over all.
    Breadth-first levels are computed from the sources until the first level
    that holds a target (at most ``max_hops``).  Vertices that lie on no
    shortest path to such a target are pruned backwards, then paths are grown
    level by level over the remaining level-increasing edges only.
    """
    spark = adjacency.sparkSession
    adj = cut(adjacency.select("src", "dst").distinct())
    if isinstance(source, DataFrame):
        seeds = source.select(F.col("id").cast("bigint").alias("id")).distinct()
    else:
        seeds = spark.createDataFrame([(int(source),)], "id bigint")
    target_ids = targets.select("id").distinct()
    level = cut(seeds.withColumn("hops", F.lit(0)))
    levels = [level]
    depth = 0
    found = level.join(target_ids, "id", "left_semi")
    while found.isEmpty() and depth < max_hops:
        depth += 1
        step = (level.join(adj, level["id"] == adj["src"]).select(F.col("dst").alias("id")).distinct()
                .join(_union([lv.select("id") for lv in levels]), "id", "left_anti")
                .withColumn("hops", F.lit(depth)))
        step = cut(step)
        if step.isEmpty():
            break
        levels.append(step)
        level = step
        found = level.join(target_ids, "id", "left_semi")
    visited = cut(_union(levels))
    if found.isEmpty():
        return spark.createDataFrame([], "target bigint, hops int, path array<bigint>")
    d = depth
    # Keep only level-increasing edges, then prune backwards from the targets found at depth d.
    dist = visited
    forward = cut(adj.join(dist.select(F.col("id").alias("src"), F.col("hops").alias("hs")), "src")
                  .join(dist.select(F.col("id").alias("dst"), F.col("hops").alias("hd")), "dst")
                  .where(F.col("hd") == F.col("hs") + 1).select("src", "dst", "hs"))
    useful = cut(found.select("id", "hops"))
    alive = useful
    for h in range(d, 0, -1):
        prev = (forward.where(F.col("hs") == h - 1)
                .join(useful.select(F.col("id").alias("dst")), "dst", "left_semi")
                .select(F.col("src").alias("id")).distinct().withColumn("hops", F.lit(h - 1)))
        useful = cut(prev)
        alive = alive.unionByName(useful)
    alive = cut(alive)
    pruned = cut(forward.join(alive.select(F.col("id").alias("src")), "src", "left_semi")
                 .join(alive.select(F.col("id").alias("dst")), "dst", "left_semi"))
    paths = cut(levels[0].select("id", F.array("id").alias("path")))
    for h in range(1, d + 1):
        paths = cut(paths.join(pruned.where(F.col("hs") == h - 1).select(F.col("src").alias("id"), "dst"), "id")
                    .select(F.col("dst").alias("id"), F.concat("path", F.array("dst")).alias("path")))
    ends = paths.join(found.select("id"), "id", "left_semi")
    return ends.select(F.col("id").alias("target"), F.lit(d).cast("int").alias("hops"), "path")
