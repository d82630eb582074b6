"""Fingerprints and groups against a plain all-pairs version."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from vigilo.llm import simhash
from tests.llm.test_components import plain as components

SCHEMA = "doc_id long, text string, fingerprint string, component_id string, id string"


def plain_print(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^ \t-\r]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark):
    random.seed(3)
    vocabulary = [f"Wörd{i}" for i in range(300)]
    rows = []
    for i in range(40):
        words = random.choices(vocabulary, k=random.choice([2, 5, 80, 400]))
        rows.append((len(rows), " ".join(words)))
        for _ in range(random.choice([0, 1, 4])):
            changed = list(words)
            changed[random.randrange(len(words))] = random.choice(vocabulary)
            rows.append((len(rows), "\n".join(changed)))
    rows += [(900, None), (901, ""), (902, " \t\n"), (903, "a"), (904, "A"), (5, rows[5][1]), (906, " x É"), (907, "long text " * 80_000)]
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA)
    prints = [plain_print(t) for _, t in rows[:-1]] + [simhash.fingerprint(rows[-1][1]) % (1 << 64)]
    edges = [(a, b) for a in set(prints) for b in set(prints) if (a ^ b).bit_count() <= 2]
    group = components(edges)
    least = {}
    for (i, _), p in zip(rows, prints, strict=True):
        key = group.get(p, p)
        least[key] = min(i, least.get(key, i))
    expected = sorted((i, f"{p:016x}", least[group.get(p, p)]) for (i, _), p in zip(rows, prints, strict=True))
    got = sorted(tuple(r) for r in simhash.near_duplicates(docs).collect())
    assert got == expected
    assert len({c for _, _, c in got}) < len(set(prints))


def test_tree_finds_every_link():
    random.seed(1)
    base = random.getrandbits(64)
    values = np.array(sorted({base ^ sum(1 << random.randrange(20) for _ in range(3)) for _ in range(400)}), dtype=np.uint64)
    found = {(int(q), int(v)) for near, v in simhash.BKTree(values).links(values, 2) for q in near}
    assert found == {(int(a), int(b)) for a in values for b in values if (int(a) ^ int(b)).bit_count() <= 2}


def test_empty_table_and_null_ids(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "a b c", None, None, None), (7, "a b c", None, None, None), (None, "other", None, None, None)], SCHEMA)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(docs).collect()) == [(0, 0), (0, 7), (7, 7)]


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d", "x", "", ""), (1, "a b c d", "x", "", ""), (None, "A b\nc d", None, None, None), (2, "quite another text", "", "", ""), (3, None, "", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert len(kept.collect()) == 3 and {(r.text or "")[:1].lower() for r in kept.collect()} == {"a", "q", ""}
    assert simhash.keep_one(docs.limit(0)).count() == 0
