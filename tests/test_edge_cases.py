"""Boundary cases of each operator, on small rows built here.

Every message body below is made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from conftest import plain_rows
from pyspark.sql import functions as F

from vigilo.config import ENVELOPE_SCHEMA, PROCESS_RULES, ProcessRule
from vigilo.operators import decode as D
from vigilo.operators import detections as R
from vigilo.operators import encode as E
from vigilo.operators import monitor as M
from vigilo.operators import quality as Q

T0 = datetime(2025, 6, 3, 10, 0, 0, tzinfo=timezone.utc)


def envelopes(spark, topic, bodies, start=T0, step=timedelta(seconds=1)):
    """Envelope rows for ``bodies`` (bytes, str, dict or None), one offset each."""
    rows = []
    for i, b in enumerate(bodies):
        if isinstance(b, dict):
            b = json.dumps(b).encode()
        elif isinstance(b, str):
            b = b.encode()
        rows.append((topic, 0, i, start + i * step, b))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def login(ts, ip="198.51.100.7", success=False, code=4625, logon=3, host="DESKTOP-AB12CD3", geo="Germany"):
    return {
        "EventCode": code,
        "timestamp": ts,
        "event_type": "login_attempt",
        "ComputerName": host,
        "src_ip": ip,
        "geo": geo,
        "success": success,
        "LogonType": logon,
    }


def at(minutes, seconds=0, micros=0):
    t = T0 + timedelta(minutes=minutes, seconds=seconds, microseconds=micros)
    return t.strftime("%Y-%m-%dT%H:%M:%S.%f")


def us(minutes, seconds=0, micros=0):
    t = T0 + timedelta(minutes=minutes, seconds=seconds, microseconds=micros)
    return (t - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


# Decoding


def test_bodies_that_are_not_one_object_decode_to_nulls(spark):
    bodies = [
        "not json",
        "42",
        '[{"EventCode": 4624}]',
        '{"EventCode": 4624} trailing',
        '{"EventCode": 4624}]{}',
        '{"EventCode": 4624}{"geo": "X"}',
        "{'EventCode': 4624}",
        b"\xef\xbb\xbf" + b'{"EventCode": 4624}',
        b'{"EventCode": 4624, "geo": "l\xff\xfeX"}',
        None,
        "null",
        "",
    ]
    rows = plain_rows(D.decode_logins(envelopes(spark, "login_logs", bodies), keep=("offset",)))
    assert all(r[1:] == (None,) * 8 for r in rows)
    assert len(rows) == len(bodies)


def test_field_rules(spark):
    body = '{"EventCode": 4624, "geo": "usa ", "success": "false", "LogonType": "10", "computername": "h", "EventCode": 7}'
    (row,) = plain_rows(D.decode_logins(envelopes(spark, "login_logs", ["  \n" + body + "\t"]), keep=()))
    code, ts, etype, host, ip, geo, success, logon = row
    assert code == "7" and geo == "usa " and success is None and logon == "10" and host is None


def test_arrays_and_objects_keep_their_json_text(spark):
    body = '{"AccountName": ["Administrator"], "Privilege": {"a": [1, 2]}, "EventCode": 4672}'
    (row,) = plain_rows(D.decode_privileges(envelopes(spark, "privileges_logs", [body]), keep=()))
    assert row[0] == "4672" and row[4] == '["Administrator"]' and row[5] == '{"a":[1,2]}'


def test_decode_any_replaces_bad_bytes_and_flags_json(spark):
    bodies = [b"a\xffb", '{"a": 1, "a": 2}', "[1, 2]", " 42 ", None, '{"a": 1} x']
    rows = plain_rows(D.decode_any(envelopes(spark, "user_create_logs", bodies)))
    got = [(r[4], r[5], r[6]) for r in sorted(rows, key=lambda r: r[2])]
    assert got == [
        ("a\ufffdb", False, None),
        ('{"a": 1, "a": 2}', False, None),
        ("[1, 2]", True, "[1,2]"),
        (" 42 ", True, "42"),
        (None, False, None),
        ('{"a": 1} x', False, None),
    ]


def test_status_labels(spark):
    bodies = [None, b"\xff", "nope", "[1]", '{"a": 1, "a": 2}', '{"a": 1}', '"text"']
    rows = plain_rows(Q.validate_records(envelopes(spark, "registry_key_logs", bodies)))
    got = [r[3] for r in sorted(rows, key=lambda r: r[2])]
    assert got == ["null_body", "bad_utf8", "not_json", "not_object", "not_json", "ok", "not_object"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-06-03T10:00:00", us(0)),
        ("2025-06-03 10:00:00.5", us(0, 0, 500000)),
        ("2025-06-03T12:00:00+02:00", us(0)),
        ("2025-06-03T10:00:00Z", us(0)),
        ("2025-06-03T10:00:00.1234567", None),
        ("2025-02-30T10:00:00", None),
        ("2025-06-03T24:00:00", None),
        ("06/03/2025 10:00:00 AM", None),
        ("1748931337", None),
        ("N/A", None),
        ("", None),
        ("2025-6-3T10:00:00", None),
    ],
)
def test_event_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "timestamp string")
    (row,) = plain_rows(D.with_event_time(df).select("event_time"))
    assert row[0] == expected


# Detections


def test_failures_need_the_boolean_false(spark):
    bodies = [login(at(0)), {**login(at(0)), "success": "false"}, {**login(at(0)), "success": None}, login(at(0), success=True)]
    rows = plain_rows(R.failed_logins(D.decode_logins(envelopes(spark, "login_logs", bodies), keep=("partition", "offset"))))
    assert [r[1] for r in rows] == [0]


def test_rdp_logons_need_both_codes(spark):
    bodies = [
        login(at(0), code=4624, logon=10, success=True),
        login(at(0), code="4624", logon="10", success=False),
        login(at(0), code=4625, logon=10),
        login(at(0), code=4624, logon=3),
    ]
    rows = plain_rows(R.rdp_logons(D.decode_logins(envelopes(spark, "login_logs", bodies), keep=("partition", "offset"))))
    assert sorted(r[1] for r in rows) == [0, 1]


def test_geo_allow_list_is_exact(spark):
    bodies = [login(at(0), geo=g) for g in ["USA", "China", "usa", "", "USA "]]
    missing = login(at(0))
    del missing["geo"]
    bodies += [missing, login(at(0), geo=None)]
    rows = plain_rows(R.geo_violations(D.decode_logins(envelopes(spark, "login_logs", bodies))))
    assert sorted(r[2] for r in rows) == ["", "China", "USA ", "usa"]


def _process(parent, child="C:\\Windows\\System32\\cmd.exe"):
    return {"EventCode": 4688, "timestamp": at(0), "ComputerName": "DESKTOP-AB12CD3", "NewProcessName": child, "ProcessCreator": parent}


def test_parent_rules(spark):
    parents = ["WINWORD.EXE", "C:\\Program Files\\winword.exe", None, " excel.exe", "Chrome.exe", "explorer.exe"]
    df = D.decode_processes(envelopes(spark, "process_creation_logs", [_process(p) for p in parents]), keep=("offset",))
    rows = sorted(plain_rows(R.classify_processes(df, keep=("offset",))), key=lambda r: r[0])
    assert [(r[8], r[9][:9] if r[9] else None) for r in rows] == [
        ("high", "T1059.001"),
        ("low", None),
        ("low", None),
        ("low", None),
        ("critical", "T1569.002"),
        ("high", "T1036 - M"),
    ]
    alerts = plain_rows(R.process_alerts(df, keep=("offset",)))
    assert sorted(r[0] for r in alerts) == [0, 4, 5]


def test_last_matching_rule_wins(spark):
    rules = list(PROCESS_RULES) + [ProcessRule("winword.exe", "powershell", "critical", "T9999 - Later rule")]
    df = D.decode_processes(envelopes(spark, "process_creation_logs", [_process("winword.exe")]))
    (row,) = plain_rows(R.classify_processes(df, rules=rules))
    assert row[-2:] == ("critical", "T9999 - Later rule")


def test_child_rules_are_a_subset(spark):
    children = ["C:\\Temp\\powershell.exe", "C:\\Windows\\System32\\cmd.exe"]
    df = D.decode_processes(envelopes(spark, "process_creation_logs", [_process("winword.exe", c) for c in children]))
    child = plain_rows(R.process_alerts(df, match_child=True))
    parent = plain_rows(R.process_alerts(df))
    assert len(child) == 1 and len(parent) == 2 and child[0] in parent


def _windows(spark, bodies):
    failed = R.failed_logins(D.decode_logins(envelopes(spark, "login_logs", bodies), keep=("partition", "offset")))
    return R.failed_login_windows(D.distinct_messages(failed.select("partition", "offset", "src_ip", "event_time")))


def _alert_starts(spark, bodies):
    rows = plain_rows(R.brute_force_alerts(_windows(spark, bodies)))
    return sorted((r[0], r[1]) for r in rows)


def test_brute_force_window_edges(spark):
    ip = "198.51.100.7"
    five = [login(at(0, s)) for s in range(5)]
    assert _alert_starts(spark, five) == [(ip, us(-1, -30)), (ip, us(-1)), (ip, us(0, -30)), (ip, us(0))]
    assert _alert_starts(spark, five[:4]) == []
    assert len(_alert_starts(spark, [login(at(0))] * 5)) == 4
    spaced = [login(at(0, 30 * i)) for i in range(5)]
    assert _alert_starts(spark, spaced) == []
    odd = [login(at(0, s)) for s in (20, 45, 70, 95, 130)]
    assert _alert_starts(spark, odd) == []
    nulls = [login(at(0), ip=None)] * 5
    assert [a for a, _ in _alert_starts(spark, nulls)] == [None] * 4


def test_window_counts_sum_to_four_per_failure(spark):
    bodies = [login(at(m, s)) for m in range(3) for s in (0, 7, 31)]
    total = sum(r[3] for r in plain_rows(_windows(spark, bodies)))
    assert total == 4 * len(bodies)


def _pairs(spark, logons, privs):
    rdp = spark.createDataFrame(logons, "ComputerName string, rdp_time timestamp")
    priv = spark.createDataFrame(privs, "ComputerName string, priv_time timestamp")
    return plain_rows(R.correlate_logon_events(rdp, priv))


def test_correlation_bounds_are_inclusive(spark):
    t = T0
    privs = [("H", t - timedelta(seconds=1)), ("H", t), ("H", t + timedelta(minutes=10)), ("H", t + timedelta(minutes=10, microseconds=1))]
    got = sorted(r[2] for r in _pairs(spark, [("H", t)], privs))
    assert got == [us(0), us(10)]


def test_correlation_emits_every_pair_and_needs_exact_hosts(spark):
    t = T0
    two = _pairs(spark, [("H", t), ("H", t + timedelta(seconds=5))], [("H", t + timedelta(minutes=1)), ("H", t + timedelta(minutes=2))])
    assert len(two) == 4
    assert _pairs(spark, [("DESKTOP7", t), (None, t)], [("DESKTOP-7", t), (None, t)]) == []


def test_correlation_across_bucket_edges(spark):
    start = datetime(2025, 6, 3, 10, 9, 59, tzinfo=timezone.utc)
    privs = [("H", start + timedelta(seconds=s)) for s in (0, 1, 300, 599, 600, 601)]
    assert len(_pairs(spark, [("H", start)], privs)) == 5


# Encoding


def test_alert_encoding_drops_nulls_and_cuts_to_milliseconds(spark):
    df = spark.createDataFrame(
        [(None, datetime(2025, 6, 3, 10, 0, 7, 179575, tzinfo=timezone.utc), 5)],
        "src_ip string, start_time timestamp, failed_count bigint",
    )
    (row,) = plain_rows(E.encode_json(df))
    assert row[0] == '{"start_time":"2025-06-03T10:00:07.179Z","failed_count":5}'


# Monitor


def test_suspicion_flags(spark):
    bodies = ['{"severity": "high"}', '{"severity": "HIGH"}', '[{"severity": "high"}]', "plain text", '{"severity": " high"}', '{"severity": 3}', '{"severity": "critical"}', '{"x": {"severity": "high"}}']
    rows = plain_rows(M.flag_suspicious(envelopes(spark, "login_logs", bodies)).select("offset", "is_suspicious"))
    assert [r[1] for r in sorted(rows)] == [True, False, False, False, False, False, True, False]
    alert = plain_rows(M.flag_suspicious(envelopes(spark, "geo_login", ["plain text"])).select("is_suspicious"))
    assert alert == [(True,)]


def test_latest_records_and_feed(spark):
    df = envelopes(spark, "login_logs", ['{"n": %d}' % i for i in range(101)]).repartition(4)
    recent = M.latest_per_topic(df)
    offsets = sorted(r[0] for r in plain_rows(recent.select("offset")))
    assert offsets == list(range(1, 101))
    feed = plain_rows(M.topic_feed(recent, "login_logs"))
    assert (1, '{"n": 100}', False) in feed and len(feed) == 100


def test_latest_records_ignore_copies(spark):
    df = envelopes(spark, "login_logs", ['{"n": %d}' % i for i in range(5)])
    doubled = df.unionByName(df).unionByName(df.filter(F.col("offset") == 4))
    recent = plain_rows(M.latest_per_topic(doubled, n=3).select("offset"))
    assert sorted(recent) == [(2,), (3,), (4,)]


def test_empty_topics_are_clean(spark):
    empty = spark.createDataFrame([], ENVELOPE_SCHEMA)
    summary = M.topic_summary(M.flag_suspicious(empty))
    rows = plain_rows(summary)
    assert len(rows) == 7 and all(r[3:] == (0, 0, True) for r in rows)
    assert plain_rows(M.overall_summary(summary)) == [(7, 0, 0)]


def test_rates_round_half_to_even(spark):
    def rate(susp, total):
        bodies = ['{"severity": "high"}'] * susp + ["{}"] * (total - susp)
        flagged = M.flag_suspicious(envelopes(spark, "system_install_logs", bodies))
        return plain_rows(M.suspicion_rate(flagged, "system_install_logs"))[0]

    assert rate(1, 8) == (8, 1, 12)
    assert rate(3, 8) == (8, 3, 38)
    assert rate(0, 0) == (0, 0, None)
    assert rate(1, 40) == (40, 1, 2)
