"""Generated inputs checked against plain Python.

Message bodies: Spark's reading must agree with Python's ``json`` module. The
bodies are made up for the tests: JSON objects with repeated keys, nested
arrays, stray brackets, text after the value, odd white space and bytes that
are not UTF-8.

Latest records: the salted two-level cut must equal a plain sort per topic,
whatever the partitioning, ties and copies.
"""

from __future__ import annotations

import json

import brute_force as BF
from conftest import plain_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vigilo.config import ENVELOPE_SCHEMA, LOGIN_SCHEMA
from vigilo.operators import decode as D
from vigilo.operators import monitor as M
from vigilo.operators import quality as Q

scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(10**6), 10**6),
    st.sampled_from(["high", "critical", "HIGH", " high", "4624", "10", "", "DESKTOP-7", "é", "[x]", "{y}"]),
)
values = st.recursive(scalars, lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.sampled_from(["a", "b", "severity"]), inner, max_size=3)), max_leaves=6)
keys = st.sampled_from(["EventCode", "timestamp", "geo", "success", "LogonType", "severity", "src_ip", "x"])


@st.composite
def bodies(draw):
    pairs = draw(st.lists(st.tuples(keys, values), max_size=6))
    text = "{" + ", ".join(json.dumps(k) + ": " + json.dumps(v) for k, v in pairs) + "}"
    kind = draw(st.sampled_from(["object", "pad", "tail", "bracket", "array", "scalar", "cut", "bytes"]))
    if kind == "pad":
        text = draw(st.sampled_from([" ", "\n", "\t", "\r\n "])) + text + draw(st.sampled_from(["", " ", "\n"]))
    elif kind == "tail":
        text = text + draw(st.sampled_from([" x", "}", "]", "]{}", ",{}", "{}", " 1", "[]"]))
    elif kind == "bracket":
        text = draw(st.sampled_from(["]", "[", "}", "{"])) + text
    elif kind == "array":
        text = "[" + text + "]"
    elif kind == "scalar":
        text = json.dumps(draw(scalars))
    elif kind == "cut":
        text = text[: draw(st.integers(0, max(0, len(text) - 1)))]
    raw = text.encode()
    if kind == "bytes":
        raw = raw[:1] + b"\xff" + raw[1:]
    return raw


def _frame(spark, raws):
    rows = [("login_logs", 0, i, None, r) for i, r in enumerate(raws)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bodies(), min_size=20, max_size=40))
def test_status_decode_and_suspicion_match_python(spark, raws):
    df = _frame(spark, raws)
    status = dict((r[2], r[3]) for r in plain_rows(Q.validate_records(df)))
    fields = [f.name for f in LOGIN_SCHEMA.fields]
    decoded = {r[0]: r[1:] for r in plain_rows(D.decode_logins(df, keep=("offset",)))}
    flags = {r[0]: r[1] for r in plain_rows(M.flag_suspicious(df).select("offset", "is_suspicious"))}
    for i, raw in enumerate(raws):
        assert status[i] == BF.status(raw), raw
        want = BF.decode(raw, fields)
        assert decoded[i] == tuple(want[f] for f in fields), raw
        assert flags[i] == BF.suspicious("login_logs", raw), raw


rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "hot", "warm", "cold"]),
        st.integers(0, 3),
        st.integers(0, 400),
        st.integers(0, 50),
        st.integers(1, 3),
    ),
    min_size=1,
    max_size=300,
    unique_by=lambda r: (r[0], r[1], r[2]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows_strategy, st.integers(1, 12), st.integers(1, 9))
def test_latest_records_match_a_plain_sort(spark, rows, n, parts):
    from datetime import datetime, timedelta, timezone

    from vigilo.operators.monitor import latest_per_topic

    base = datetime(2025, 6, 3, tzinfo=timezone.utc)
    # Made-up records: arrival times collide on purpose, and each record is landed 1 to 3 times.
    data = [(t, p, o, base + timedelta(seconds=s), b"x") for t, p, o, s, copies in rows for _ in range(copies)]
    df = spark.createDataFrame(data, ENVELOPE_SCHEMA).repartition(parts)
    got = sorted((r[0], r[1], r[2]) for r in plain_rows(latest_per_topic(df, n)))
    expected = []
    for topic in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == topic), key=lambda r: (r[3], r[1], r[2]), reverse=True)
        expected += [(r[0], r[1], r[2]) for r in mine[:n]]
    assert got == sorted(expected)
