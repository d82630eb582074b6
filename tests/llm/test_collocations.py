"""Collocations against a count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vigilo.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(docs: list[tuple], support: int, most_words: int, top: int) -> list[tuple]:
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, most_words + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        dropped = {
            longer[i:j] for longer, a in candidates.items() for i in range(len(longer)) for j in range(i + 2, len(longer) + 1)
            if j - i < len(longer) and 100 * a >= 100 * f[longer[i:j]]
        }
        scored = []
        for p, a in candidates.items():
            if p not in dropped:
                score, _, left, right = min((1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        rows += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


def _texts(rng: random.Random, n: int) -> list[tuple]:
    """Made-up texts with set phrases, odd white space and marks."""
    sets = ["in spite of", "New York city", "ça va bien", "a b c", "x\x00y z w v u t"]
    rows = []
    for _ in range(n):
        words = [rng.choice([*sets, *"abcdefgh"]) for _ in range(rng.randint(0, 40))]
        text = "".join(word + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\r\n"]) for word in words)
        rows.append((text, rng.choice(["en", "en", "en", "fr", None])))
    return [*rows, (None, "en"), ("", "xx"), (" .. ", "yy"), rows[0], rows[0]]


@pytest.mark.parametrize(("shard_bytes", "support", "top"), [(1 << 25, 12, 1000), (700, 12, 1000), (3000, 5, 20), (1, 3, 50)])
def test_collocations_equal_a_count_of_all_phrases(spark, shard_bytes, support, top):
    rows = _texts(random.Random(support), 150)
    docs = spark.createDataFrame([(*row, 0) for row in rows], "text string, lang string, n int").repartition(5)
    got = sorted(map(tuple, collocations.top_collocations(docs, support, 5, top, shard_bytes).collect()))
    expected = plain_collocations(rows, support, 5, top)
    assert expected
    assert got == expected


def test_many_small_shards_leave_only_phrases_that_reach_the_support(spark):
    rows = [(f"made up {i} unique{i} other{i}", "en") for i in range(300)]
    texts = spark.createDataFrame(rows, "text string, lang string")
    total = sum(len(text) for text, _ in rows)
    bitmap = collocations._possibly_frequent(texts, total, support=100, most_words=5, shard_bytes=1)
    assert 3 <= np.bitwise_count(bitmap).sum() <= 6  # two bits each for "made", "up" and "made up"


@pytest.mark.parametrize("held_phrases", [1 << 20, 1])
def test_a_task_sends_a_phrase_once_for_all_its_shards(spark, held_phrases):
    shards, tasks = 40, 2
    rows = [("made up text, made up", "en")] * shards
    texts = spark.createDataFrame(rows, "text string, lang string").coalesce(tasks)
    bitmap = spark.sparkContext.broadcast(np.array([-1], np.int64).view(np.uint64))  # every phrase may be frequent
    # Rows that come in one batch are one shard at least, so each row is a batch of its own.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        sent = collocations._exact_counts(texts, bitmap, most_words=5, shard_bytes=1, held_phrases=held_phrases).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    counts = Counter()
    for _, phrase, n_words, n in sent:
        counts[phrase, n_words] += n
    assert counts == {(None, 0): 5 * shards, ("made", 1): 2 * shards, ("up", 1): 2 * shards, ("text", 1): shards,
                      ("made up", 2): 2 * shards, ("up text", 2): shards, ("made up text", 3): shards}
    assert len(sent) == len(counts) * (tasks if held_phrases > 1 else shards)


def test_scores_are_exact_beyond_64_bits(spark):
    n, a, left, right = 10**15 + 7, 10**12 + 3, 10**13 + 9, 10**13 + 1
    rows = [("en", None, 0, n), ("en", "a b", 2, a), ("en", "a", 1, left), ("en", "b", 1, right)]
    scored = collocations.score(spark.createDataFrame(rows, "lang string, phrase string, n_words int, n long"))
    assert list(map(tuple, scored.collect())) == [("en", "a b", a, left, right, n, 1000 * a * n // (left * right))]


def test_no_documents(spark):
    assert collocations.top_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
