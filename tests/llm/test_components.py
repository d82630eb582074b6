"""Components against a plain union of sets."""

from __future__ import annotations

import random

import pytest

from vigilo.llm.components import connected_components


def plain(edges):
    near = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for node in sorted(near):
        stack = [] if node in found else [node]
        while stack:
            x = stack.pop()
            if x not in found:
                found[x] = node
                stack += near[x]
    return found


@pytest.mark.parametrize("edges", [
    [(i, i + 1) for i in range(60)],
    [(0, i) for i in range(1, 50)] + [(99, i) for i in range(60, 80)] + [(5, 5), (None, 1), (3, None), (0, 1)],
    [(random.Random(i).randrange(150), random.Random(i + 999).randrange(150)) for i in range(90)],
    [],
])
def test_matches_a_plain_union(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    got = connected_components(df).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == plain(edges)
