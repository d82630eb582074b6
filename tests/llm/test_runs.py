"""Periodic runs against a comparison of all stretches."""

from __future__ import annotations

import random

import numpy as np

from vigilo.llm import runs


def plain_runs(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """Runs by trying every period and every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(least, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _looping(rng: random.Random) -> list[int]:
    """Made-up word numbers with nested and neighbouring loops."""
    words: list[int] = []
    for _ in range(rng.randint(1, 6)):
        part = [rng.randrange(rng.choice([2, 5, 300])) for _ in range(rng.randint(0, 60))]
        times = rng.choice([1, 1, 2, 3, 7])
        words += part * times + part[: rng.randint(0, len(part))]
    return words


def test_runs_equal_a_comparison_of_all_stretches():
    rng = random.Random(5)
    total = 0
    for _ in range(400):
        words = _looping(rng)
        expected = plain_runs(words)
        total += len(expected)
        assert runs.find_runs(np.array(words, np.int64)) == expected, words
    assert total > 500


def test_very_long_loops_take_little_time():
    root = list(range(40)) * 3 + list(range(1000, 1500))
    words = np.array(root * 600 + [7] * 200_000, np.int64)
    found = runs.find_runs(words)
    assert (0, len(root) * 600, len(root)) in found
    assert (len(root) * 600, 200_000, 1) in found
    assert len(found) == 602


def test_a_word_seen_once_splits_a_segment():
    words = np.array([*range(6), *range(6), 99, *range(6), 50, *range(6), *range(6)], np.int64)
    assert runs.surviving_segments(words) == [(0, 12), (20, 32)]


def test_collapsing_documents(spark):
    loop = "so it goes on and on\tand on and on and on and on and on and\non"
    rows = [(1, loop, 0), (2, None, 0), (3, " \n ", 0), (4, "é " * 12 + "b", 0), (4, "é " * 12 + "b", 0), (5, "x " * 11, 0), (None, "a b " * 6, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted(map(tuple, runs.collapse_runs(docs).collect()), key=str)
    assert got == sorted([
        (1, 18, [(3, 15, 2)], "so it goes on and"),
        (2, 0, [], ""),
        (3, 0, [], ""),
        (4, 13, [(0, 12, 1)], "é b"),
        (4, 13, [(0, 12, 1)], "é b"),
        (5, 11, [], " ".join("x" * 11)),
        (None, 12, [(0, 12, 2)], "a b"),
    ], key=str)
    assert runs.collapse_runs(docs.where("false")).count() == 0
