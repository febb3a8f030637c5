"""Periodic runs against a search of every period. All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from lakeshore.llm import periodic_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(6, 4 * period):
                found.setdefault((i, j + period - i), period)
            i = max(i + 1, j)
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda r: (r[0], r[2]))


def stuttering(rng: random.Random) -> list[bytes]:
    letters = "abcde"[:rng.choice([1, 2, 2, 3, 5])].encode()
    word = lambda: bytes([rng.choice(letters)])
    part = [word() for _ in range(rng.randint(1, 9))]
    return [*(word() for _ in range(rng.randint(0, 30))), *(part * 7)[:rng.randint(0, 60)], *(word() for _ in range(rng.randint(0, 9)))]


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(1)
    for _ in range(500):
        texts = [stuttering(rng) for _ in range(rng.randint(1, 5))]
        assert periodic_runs.find_runs(texts) == [all_runs(t) for t in texts]


def test_wavelet_tree_ranks():
    rng = np.random.default_rng(2)
    values = rng.permutation(100)
    tree = periodic_runs.WaveletTree(values)
    low, high = np.sort(rng.integers(0, 101, (2, 500)), axis=0)
    low, high = low[low < high], high[low < high]
    limit = np.array([rng.choice(values[a:b]) for a, b in zip(low, high)])
    rank = tree.below(low, high, limit)
    assert rank.tolist() == [(values[a:b] < x).sum() for a, b, x in zip(low, high, limit)]
    assert tree.smallest(low, high, rank).tolist() == limit.tolist()


def test_collapsed_texts_and_odd_rows(spark):
    texts = [None, "", " \n", "ha " * 6, "ha " * 5, "so: " + "tick tock " * 4 + "tick end", "so: " + "tick tock " * 4 + "tick end", "x y z " * 40_000]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, n_runs int, start string")
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    shown = [(r.n_runs, r.start, r.length, r.period, r.exponent_milli, r.collapsed) for _, r in sorted(got.items())]
    nothing = (0, None, None, None, None)
    assert shown == [(*nothing, ""), (*nothing, ""), (*nothing, ""), (1, 0, 6, 1, 6000, "ha"), (*nothing, "ha ha ha ha ha"),
                     *[(1, 1, 9, 2, 4500, "so: tick tock end")] * 2, (1, 0, 120_000, 3, 40_000_000, "x y z")]
    assert periodic_runs.periodic_runs(docs.limit(0)).collect() == []


def test_strongest_run_is_exact():
    a, b = (5, 3 * 10 ** 9 + 1, 10 ** 9), (0, 3 * 10 ** 9 + 4, 10 ** 9 + 1)
    assert periodic_runs.strongest([a, b]) == max([a, b], key=lambda r: r[1] * 10 ** 30 // r[2])
    assert periodic_runs.strongest([(9, 8, 2), (1, 12, 3), (1, 8, 2)]) == (1, 8, 2)
