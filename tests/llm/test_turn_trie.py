"""The trie of conversation turns against a brute-force one, on turns made up for the test."""

import hashlib
import random

import pytest

from tessera.llm import turn_trie

SCHEMA = "conv_id long, turn int, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(rows, more=()):
    """All nodes, from the full list of beginnings of every conversation."""
    convs = {i: [] for i in more}
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        convs.setdefault(conv_id, []).append((role or "", text or ""))
    members = {}
    for conv_id, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = set()
    for node, ids in members.items():
        below = [x for x in members if x[:len(node)] == node]
        leaves = [x for x in below if not any(len(y) > len(x) and y[:len(x)] == x for y in below)]
        ends = ",".join(str(i) for i in sorted(ids) if len(convs[i]) == len(node))
        found.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                   sum(len(x) == len(node) + 1 for x in below), len(leaves),
                   sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x), hashlib.sha256(ends.encode()).hexdigest()))
    return found


def made_up_turns(seed=5, convs=120):
    rng = random.Random(seed)
    rows = []
    for conv_id in range(convs):
        size = rng.choice([1, 2, 3, 4, 9])
        for turn in range(size):
            words = "same start" if turn < 3 and conv_id % 4 else rng.choice(["é", "yes", "no", None])
            rows.append((conv_id, turn or None, rng.choice(["user", "user", None]) if turn > 3 else "user", words))
    return rows


@pytest.mark.parametrize("limit", [1, 40, 20_000])
def test_trie_matches_brute_force_however_containers_burst(spark, monkeypatch, limit):
    monkeypatch.setattr(turn_trie, "CONTAINER_TURNS", limit)
    monkeypatch.setattr(turn_trie, "IDS_A_PART", 3)
    rows, more = made_up_turns(), [500, 501, 7]
    found = turn_trie.turn_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in more], "conv_id long"))
    assert found.columns == COLUMNS
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(rows, more)


def test_odd_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert turn_trie.turn_trie(empty).count() == 0
    rows = [(1, None, None, None), (1, None, None, None), (2, 0, "user", "x" * 100_000), (3, 5, "user", "x" * 100_000)]
    extra = spark.createDataFrame([*rows, (None, 1, "user", "no id")], SCHEMA).selectExpr("*", "1 as path", "'a' as top")
    assert {tuple(r) for r in turn_trie.turn_trie(extra).collect()} == brute_force(rows)
