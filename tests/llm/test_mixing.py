"""The mix reaches its target and shows every document."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from vigilo.llm import mixing

SCHEMA = "doc_id long, text string, source string, mix_epoch string, hash string, whole string"


def made_up(sizes):
    return [(i * 10_000 + k, "five words in this text", name, "", "", "") for i, (name, n) in enumerate(sizes.items()) for k in range(n)]


def test_no_source_is_repeated_too_often(spark):
    sizes = {"big": 3000, "mid": 1000, None: 300}
    docs = spark.createDataFrame(made_up(sizes), SCHEMA)
    mixed = mixing.mix(docs, max_repeats=2.5).collect()
    seen = Counter(r.source for r in mixed)
    assert seen["big"] == 3000 and abs(seen[None] - 750) <= 1
    exponent = 1 - math.log(2.5) / math.log(10)
    assert seen["mid"] / 1000 == pytest.approx(3 ** (1 - exponent), abs=0.01)
    assert len({r.doc_id for r in mixed}) == 4300
    assert len({(r.doc_id, r.mix_epoch) for r in mixed}) == len(mixed)
    blocks = Counter((r.source, r.mix_block) for r in mixed)
    assert {r.mix_block for r in mixed} == set(range(mixing.BLOCKS))
    assert all(abs(blocks["big", b] - 3000 / mixing.BLOCKS) < 35 for b in range(mixing.BLOCKS))


def test_entropy_target(spark):
    sizes = {"a": 2000, "b": 500, "c": 100}
    mixed = mixing.mix(spark.createDataFrame(made_up(sizes), SCHEMA), target_entropy=1.0)
    counts = [r["count"] for r in mixed.groupBy("source").count().collect()]
    entropy = -sum(c / sum(counts) * math.log(c / sum(counts)) for c in counts)
    assert entropy == pytest.approx(1.0, abs=0.005)


def test_odd_rows_stay(spark):
    rows = [(1, None, "a", "", "", ""), (2, "", "empty", "", "", ""), (None, "x y", None, None, None, None), (3, "x", "a", "", "", ""), (3, "x", "a", "", "", "")]
    mixed = mixing.mix(spark.createDataFrame(rows, SCHEMA))
    first = [r for r in mixed.collect() if r.mix_epoch == 0]
    assert Counter(r.doc_id for r in first) == Counter(r[0] for r in rows)
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
