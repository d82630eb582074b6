"""Findings against plain pattern matching, and how copied values are told from live ones. All credentials are made up."""

from __future__ import annotations

import random
import re

from vigilo.llm import secrets

SCHEMA = "doc_id long, text string, source string, spans string, row string, examples string"
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_base_findings_match_plain_matching(spark):
    random.seed(5)
    parts = ["password", "PassWD", "api_key", "apikey", "secret", "token", "=", ":", " ", '"', "'", "abc", "abcdef", "AKIA", "A1B2C3D4E5F6G7H8", "0123456789abcdef", "é", "😀", "\n", "-", ".", "x"]
    texts = ["".join(random.choices(parts, k=random.randrange(1, 40))) for _ in range(400)]
    texts += [None, "", "password=token=abcdef", "token=secret:abcdef", "token=token:abcdef", "ſecret=abcdef", "toKen=abcdef", "words " * 50_000 + "token=abcdefgh"]
    docs = spark.createDataFrame([(i, t, "s", "", "", "") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: sorted((s.start, s.kind, s.end) for s in r.spans if s.kind < 3) for r in secrets.scan(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def rows():
    copied, live, opaque = "password=copied1234", "password=live987654", "Zx9" * 9
    found = [(i, f"é {copied} end", f"owner{i}", "", "", "") for i in range(4)]
    found += [(10 + i, f"{live} {live}", "owner1", "", "", "") for i in range(4)]
    found += [(20, f"a {opaque} b", None, "", "", ""), (20, f"a {opaque} b", None, "", "", ""), (None, "token=12345678", None, None, None, None)]
    return found + [(30, None, "x", "", "", ""), (31, "", "x", "", "", ""), (32, "clean", "x", "", "", "")]


def test_widely_copied_values_are_examples(spark):
    got = secrets.scan(spark.createDataFrame(rows(), SCHEMA)).collect()
    assert len(got) == len(rows())
    assert {r.doc_id for r in got if r.examples} == {0, 1, 2, 3}
    assert [len(r.spans) for r in got if r.doc_id == 20] == [1, 1]
    # Four repositories of one owner have the same live value; the other live ones are in a single repository.
    assert {r.doc_id for r in got if r.reused} == {10, 11, 12, 13}


def test_redaction_keeps_rows_and_other_columns(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    redacted = secrets.redact(docs)
    assert redacted.columns == docs.columns
    texts = sorted((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in redacted.collect())
    expected = [(i, "é [example] end") for i in range(4)] + [(10 + i, "[secret] [secret]") for i in range(4)]
    expected += [(20, "a [secret] b")] * 2 + [(-1, "[secret]"), (30, ""), (31, ""), (32, "clean")]
    assert texts == sorted(expected)


def test_overlapping_findings_leave_nothing(spark):
    text = 'token = "' + "0123456789abcdef" * 3 + '" tail'
    docs = spark.createDataFrame([(1, text, "s", "", "", "")], SCHEMA)
    assert secrets.redact(docs).first().text == '[secret]" tail'
    assert secrets.scan(docs.limit(0)).count() == 0 and secrets.redact(docs.limit(0)).count() == 0
