from pyspark.sql import functions as F

from tessera.operators import social


def _lines(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, friends string")


def test_mutual_friends_golden(spark):
    # Users A..E as ids 1..5: A: BCD; B: ACDE; C: ABDE; D: ABCE; E: BCD.
    rows = [(1, "2 3 4"), (2, "1 3 4 5"), (3, "1 2 4 5"), (4, "1 2 3 5"), (5, "2 3 4")]
    edges = social.parse_adjacency(_lines(spark, rows)).edges
    got = {(r.user_a, r.user_b): list(r.mutual) for r in social.mutual_friends(edges).collect()}
    assert got == {
        (1, 2): [3, 4], (1, 3): [2, 4], (1, 4): [2, 3], (2, 3): [1, 4, 5], (2, 4): [1, 3, 5],
        (2, 5): [3, 4], (3, 4): [1, 2, 5], (3, 5): [2, 4], (4, 5): [2, 3],
    }


def test_one_sided_pairs_and_dirty_tokens(spark):
    # Made-up lines with a junk token, a self id, a repeat, odd blanks and a null list.
    rows = [(1, "2  3 3 n/a 1 "), (2, "1 3"), (3, None), (1, "4"), (4, "1\t2"), (9, "")]
    parsed = social.parse_adjacency(_lines(spark, rows))
    edges = {(r.user_id, r.friend_id) for r in parsed.edges.collect()}
    assert edges == {(1, 2), (1, 3), (1, 4), (2, 1), (2, 3), (4, 1), (4, 2)}
    report = parsed.report.first()
    assert (report.malformed_tokens, report.null_lists) == (1, 1)
    every = {(r.user_a, r.user_b): (list(r.mutual), r.n_mutual)
             for r in social.mutual_friends(parsed.edges, keep_empty=True).collect()}
    # 1-2 listed by both: F(1) & F(2) = {3}; 1-4 by both: F(1) & F(4) = {2}; 2-3 and 1-3 one-sided.
    assert every[(1, 2)] == ([3], 1)
    assert every[(1, 4)] == ([2], 1)
    assert every[(1, 3)] == ([], 0)
    assert every[(2, 3)] == ([], 0)
    assert every[(2, 4)] == ([], 0)
    non_empty = {k for k, v in every.items() if v[1] > 0}
    assert non_empty == {(r.user_a, r.user_b) for r in social.mutual_friends(parsed.edges).collect()}


def test_repeated_rows_change_nothing(spark):
    rows = [(1, "2 3"), (2, "1 3"), (3, "1 2")]
    once = social.mutual_friends(social.parse_adjacency(_lines(spark, rows)).edges)
    twice = social.mutual_friends(social.parse_adjacency(_lines(spark, rows + rows)).edges)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_matches_brute_force_on_a_hub_graph(spark):
    import random
    rnd = random.Random(7)
    adj = {u: set() for u in range(1, 41)}
    for u in range(2, 41):
        adj[u].add(1)  # user 1 is a hub listed by everyone
        if rnd.random() < 0.5:
            adj[1].add(u)
        for v in rnd.sample(range(1, 41), 5):
            if v != u:
                adj[u].add(v)
    rows = [(u, " ".join(map(str, sorted(f)))) for u, f in adj.items()]
    edges = social.parse_adjacency(_lines(spark, rows)).edges
    got = {(r.user_a, r.user_b): list(r.mutual) for r in social.mutual_friends(edges, keep_empty=True).collect()}
    want = {}
    for a in adj:
        for b in adj:
            if a < b and (b in adj[a] or a in adj[b]):
                both = b in adj[a] and a in adj[b]
                want[(a, b)] = sorted(adj[a] & adj[b]) if both else []
    assert got == want


def test_text_lines_are_ordered(spark):
    rows = [(1, "2 3"), (2, "1 3"), (3, "1 2")]
    result = social.mutual_friends(social.parse_adjacency(_lines(spark, rows)).edges)
    lines = [r.value for r in social.mutual_friends_lines(result).collect()]
    assert lines == ["((1,2),Set(3))", "((1,3),Set(2))", "((2,3),Set(1))"]
    assert result.where(F.col("n_mutual") != F.size("mutual")).count() == 0
