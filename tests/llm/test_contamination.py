"""String tiling against a brute-force version, and its memory on repeated words."""

import random
import tracemalloc

import numpy as np

from tessera.llm.contamination import MIN_TILE, Benchmark, tile


def slow_tiles(text, item):
    """Greedy string tiling by comparing all places: the covered words, longest match first."""
    text_free, item_free, covered = [True] * len(text), [True] * len(item), 0
    while True:
        best = (0, 0, 0)
        for a in range(len(text)):
            for b in range(len(item)):
                n = 0
                while (a + n < len(text) and b + n < len(item) and text[a + n] == item[b + n] and text_free[a + n]
                       and item_free[b + n]):
                    n += 1
                best = max(best, (n, -a, -b))
        n, a, b = best[0], -best[1], -best[2]
        if n < MIN_TILE:
            return covered
        text_free[a:a + n] = item_free[b:b + n] = [False] * n
        covered += n


def test_tiles_cover_what_brute_force_covers():
    rng = random.Random(4)
    for _ in range(60):
        item = [rng.randrange(1, 30) for _ in range(40)]
        cut = rng.randrange(40)
        text = [0, *item[cut:], 0, 0, *item[:cut], *(rng.randrange(30) for _ in range(20))]
        text[rng.randrange(len(text))] = 0
        assert tile(np.array(text, np.uint64), np.array(item, np.uint64))[0] == slow_tiles(text, item)


def test_repeated_words_need_little_memory():
    bench = Benchmark([(1, "0 " * 2_000), (2, "0 0 0 1 " * 500)])
    for words in (["0"] * 16_000, ["0", "0", "0", "1"] * 4_000, ["0", "0", "0", "0", "1"] * 3_000):
        ids = np.array([bench.vocabulary[w] for w in words], np.uint64)
        tracemalloc.start()
        found = {k: tile(ids, bench.items[k])[0] for k in bench.candidates(ids, 0.6)}
        assert tracemalloc.get_traced_memory()[1] < 20e6
        tracemalloc.stop()
        assert found
