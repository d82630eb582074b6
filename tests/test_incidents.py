"""Investigation jobs against plain-Python versions, on small and on dirty tables."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import brute_force as BF
from conftest import plain_rows, same_rows

from vigilo.operators import incidents as I
from vigilo.plans import batch as B

TEN_MINUTES = 600 * BF.SECOND


def _foreign_logons(folder):
    return [
        (d["partition"], d["offset"], d["src_ip"], d["geo"], d["ComputerName"], BF.event_time(d["timestamp"]))
        for d in BF.decoded(folder, "login_logs")
        if d["EventCode"] == "4624" and d["LogonType"] == "10" and d["geo"] is not None and d["geo"] not in BF.ALLOWED
    ]


def test_brute_force_incidents(spark, folder):
    windows = defaultdict(list)
    for ip, start, end, *_ in BF.brute_force(folder):
        windows[ip].append((start, end))
    logins = [(d["src_ip"], d["ComputerName"], d["success"], BF.event_time(d["timestamp"])) for d in BF.decoded(folder, "login_logs")]
    expected = []
    for ip, found in windows.items():
        merged = []
        for start, end in sorted(found):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], end, merged[-1][2] + 1)
            else:
                merged.append((start, end, 1))
        mine = [(host, ok, t) for source, host, ok, t in logins if source == ip and t is not None]
        for start, end, alerts in merged:
            failed = [(host, t) for host, ok, t in mine if ok is False and start <= t < end]
            first, last = min(t for _, t in failed), max(t for _, t in failed)
            breach = min((t for _, ok, t in mine if ok is True and first <= t <= last + TEN_MINUTES), default=None)
            expected.append((ip, first, last, alerts, len(failed), len({h for h, _ in failed if h is not None}), breach))
    got = B.brute_force_incidents(spark, folder)
    same_rows(got, expected)
    assert sum(r.alert_count for r in got.collect()) == len(BF.brute_force(folder))


def test_intrusion_triage(spark, folder):
    parents = {rule[0] for rule in BF.RULES}
    seen = [[(d["ComputerName"], d["timestamp"]) for d in BF.decoded(folder, "privileges_logs")]]
    seen.append([
        (d["ComputerName"], d["timestamp"])
        for d in BF.decoded(folder, "process_creation_logs")
        if (d["ProcessCreator"] or "").lower() in parents
    ])
    for topic, host in (("user_create_logs", "ComputerName"), ("system_install_logs", "AccountName")):
        bodies = [BF.decode(r["value"], [host, "timestamp"]) for r in BF.messages(BF.load(folder, topic))]
        seen.append([(d[host], d["timestamp"]) for d in bodies])
    timed = [[(host, BF.event_time(t)) for host, t in rows] for rows in seen]
    expected = []
    for row in _foreign_logons(folder):
        host, at = row[4], row[5]
        known = host is not None and at is not None
        expected.append(row + tuple(sum(known and h == host and t is not None and at <= t <= at + TEN_MINUTES for h, t in rows) for rows in timed))
    same_rows(B.intrusion_triage(spark, folder), expected)


def _reach(entries, executions):
    reached = {}
    for host, at in entries:
        reached[host] = min(at, reached.get(host, at))
    entered, changed = dict(reached), True
    while changed:
        changed = False
        for source, target, at in executions:
            if source in reached and reached[source] <= at and at < reached.get(target, at + 1):
                reached[target], changed = at, True
    return [(host, at, entered.get(host) == at) for host, at in reached.items()]


def test_lateral_movement_reach(spark, folder):
    executions = []
    for d in BF.decoded(folder, "process_creation_logs"):
        found = re.match(r"psexec(\.exe)? +\\\\([^ ]+)", d["ProcessCommandLine"] or "", re.I | re.A)
        at = BF.event_time(d["timestamp"])
        if found and at is not None and d["ComputerName"] is not None:
            executions.append((d["ComputerName"], found[2], at))
    entries = [(r[4], r[5]) for r in _foreign_logons(folder) if r[4] is not None and r[5] is not None]
    same_rows(B.lateral_movement_reach(spark, folder), _reach(entries, executions))


def test_reach_follows_chains_loops_and_equal_times(spark):
    zero = datetime(2025, 6, 3, tzinfo=timezone.utc)

    def times(rows):
        return [(*r[:-1], zero + timedelta(seconds=r[-1])) for r in rows]

    entries = [("a", 5), ("a", 9), ("d", 50), ("x", 7)]
    executions = [("a", "b", 5), ("b", "c", 5), ("c", "d", 20), ("d", "a", 21), ("a", "e", 4), ("c", "f", 4), ("b", "x", 7), ("q", "r", 9)]
    got = I.reachable_hosts(
        spark.createDataFrame(times(entries), "host string, at timestamp"),
        spark.createDataFrame(times(executions), "source string, target string, at timestamp"),
    )
    start = int(zero.timestamp()) * BF.SECOND
    rows = sorted((host, (at - start) // BF.SECOND, is_entry) for host, at, is_entry in plain_rows(got))
    assert rows == [("a", 5, True), ("b", 5, False), ("c", 5, False), ("d", 20, False), ("x", 7, True)]


def test_following_events_count_at_both_ends(spark):
    zero = datetime(2025, 6, 3, tzinfo=timezone.utc)
    at = lambda seconds: zero + timedelta(seconds=seconds)
    logons = spark.createDataFrame([(1, "h", at(30)), (2, "h", at(600)), (3, None, at(30)), (4, "h", None)], "id int, ComputerName string, rdp_time timestamp")
    events = [("h", at(s), "p") for s in (29, 30, 30, 599, 600, 630)] + [("h", at(630.000001), "p"), ("h", at(1200), "q"), ("i", at(30), "p"), ("h", None, "p")]
    got = I.count_following(logons, spark.createDataFrame(events, "ComputerName string, event_time timestamp, kind string"), ["id"], ["p", "q"])
    assert sorted(map(tuple, got.collect())) == [(1, 5, 0), (2, 3, 1), (3, 0, 0), (4, 0, 0)]
