"""Removed bytes against a plain comparison of all passages."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from vigilo.llm import repeats, suffixes

SCHEMA = "doc_id long, text string, key string, start string, spans string"


def plain(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 399):
            if seen[d[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        edges = [i for i in range(len(d) + 1) if (i > 0 and gone[i - 1]) != (i < len(d) and bool(gone[i]))]
        yield len(d), list(zip(edges[::2], edges[1::2], strict=True)), kept


def made_up():
    r = random.Random(4)
    prose = lambda n: "".join(r.choices("abcdé \n", k=n))
    shared = [prose(n) for n in (399, 400, 401, 900, 3000)]
    texts = [None, "", "short", "short", prose(380), "x" * 1000, "ab " * 400, "x" * 399, "x" * 400]
    for _ in range(45):
        text = prose(r.randrange(600))
        for _ in range(r.randrange(4)):
            part = r.choice(shared)
            low = r.randrange(len(part) // 3)
            part = part[low : len(part) - r.randrange(len(part) // 3)] if r.random() < 0.6 else part
            if r.random() < 0.5:
                k = r.randrange(len(part))
                part = part[:k] + "#" + part[k + 1 :]
            text += part + prose(r.randrange(300))
        texts.append(text)
    return texts + [texts[12], texts[12]]


@pytest.mark.parametrize("gathered", [10_000, 3])
def test_matches_a_comparison_of_all_passages(spark, monkeypatch, gathered):
    monkeypatch.setattr(repeats, "GATHERED", gathered)
    texts = made_up()
    docs = spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], SCHEMA)
    got = sorted((r.doc_id, r.n_bytes, [tuple(cut) for cut in r.removed], bytes(r.kept)) for r in repeats.remove_repeats(docs).collect())
    assert got == [(i, *p) for i, p in enumerate(plain(texts))]


def test_repeated_rows_null_ids_and_long_texts(spark):
    long = " ".join(map(str, range(250_000)))
    rows = [(None, "y" * 50 + long[:500], None, None, None), (1, long, "", "", ""), (2, "é" * 300, "", "", ""), (2, "é" * 300, "", "", "")]
    got = sorted((r.doc_id or 0, r.n_bytes - len(r.kept), len(r.removed)) for r in repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(0, 500, 1), (1, 500, 1), (2, 600, 1), (2, 600, 1)]
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sorting():
    r = random.Random(2)
    for known in (0, 5):
        strings = [b"k" * known + bytes(r.choices(b"ab", k=r.choice([0, 3, 15, 16, 17, 60]))) for _ in range(300)]
        strings += [b"k" * known + b"a" * n for n in range(40)] * 2
        order = suffixes.sorted_order(strings, known)
        assert sorted(order) == list(range(len(strings)))
        assert [strings[i] for i in order] == sorted(strings)
    assert suffixes.sorted_order([]) == [] and suffixes.common_prefix(b"abc", b"abd") == 2 and suffixes.common_prefix(b"", b"a") == 0
