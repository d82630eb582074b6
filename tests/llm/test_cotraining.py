"""Held-out accuracy of the quality classifier on made-up documents."""

from __future__ import annotations

import random

from vigilo.llm import cotraining

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, score string, label string, id string"
LABELS = "doc_id long, quality int"


def made_up(i: int) -> tuple:
    r = random.Random(i)
    words = ["".join(r.choices("abcdefghijklm", k=r.randrange(2, 9))) for _ in range(r.choice([30, 200]))]
    good = i % 4 != 0
    text = " ".join(words) if good else r.choice([" ".join(w.upper() + "!!" for w in words), " | ".join(words), " ".join(words[:3] * 40)])
    return i, text, "tidy" if good else "dump", "en", len(text), "x", "y", "z"


def test_unseen_documents_are_judged_rightly(spark):
    rows = [made_up(i) for i in range(600)]
    labels = [(i, int(i % 4 != 0)) for i in range(0, 600, 3)] + [(1, None), (None, 1), (3, 0), (9999, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = cotraining.fit(docs, spark.createDataFrame(labels, LABELS))
    assert min(model.passed["text"], model.passed["metadata"]) > 100  # each view has taught the other
    got = {r.doc_id: r.kept for r in cotraining.score(docs, model).collect()}
    unseen = [i for i in range(600) if i % 3]
    assert sum(got[i] == (i % 4 != 0) for i in unseen) / len(unseen) > 0.97
    kept = cotraining.keep_good(docs, model)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {i for i, k in got.items() if k}


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, None, None, None, None, None, None), (2, "", "", "", 0, "", "", ""), (None, "a b", "s", "en", 3, "", "", ""), (2, "", "", "", 0, "", "", ""), (5, "long text " * 200_000, "s", "en", -1, "", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for labels in ([], [(1, 1), (2, 1)]):
        model = cotraining.fit(docs, spark.createDataFrame(labels, LABELS))
        assert [r.kept for r in cotraining.score(docs, model).collect()] == [True] * 5
    trained = cotraining.fit(spark.createDataFrame([made_up(i) for i in range(80)], SCHEMA), spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(80)], LABELS))
    assert cotraining.score(docs, trained).count() == 5
    none = docs.limit(0)
    assert cotraining.score(none, cotraining.fit(none, spark.createDataFrame([], LABELS))).count() == 0
