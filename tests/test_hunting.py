"""Threat-hunting jobs against plain-Python versions, on small and on dirty tables."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import brute_force as BF
from conftest import plain_rows, same_rows

from vigilo.operators import hunting as H
from vigilo.plans import hunting as P

TEN_MINUTES = 600 * BF.SECOND
HOUR = 3600 * BF.SECOND


def _decoded(folder, topic, *fields):
    rows = BF.messages(BF.load(folder, topic))
    return [(r["partition"], r["offset"], BF.decode(r["value"], [*fields, "timestamp"])) for r in rows]


def _times(folder, topic, host="ComputerName"):
    by_host = defaultdict(list)
    for _, _, d in _decoded(folder, topic, host):
        at = BF.event_time(d["timestamp"])
        if d[host] is not None and at is not None:
            by_host[d[host]].append(at)
    return by_host


def test_attack_chains(spark, folder):
    stages = [_times(folder, "privileges_logs"), _times(folder, "user_create_logs"), _times(folder, "system_install_logs", "AccountName")]
    expected = []
    for d in BF.decoded(folder, "login_logs"):
        start, host = BF.event_time(d["timestamp"]), d["ComputerName"]
        if d["EventCode"] != "4624" or d["LogonType"] != "10" or d["geo"] is None or d["geo"] in BF.ALLOWED or None in (start, host):
            continue
        at, found = start, []
        for events in stages:
            at = None if at is None else min((t for t in events.get(host, []) if at <= t <= start + 24 * HOUR), default=None)
            found.append(at)
        if found[0] is not None:
            expected.append((d["partition"], d["offset"], d["src_ip"], d["geo"], host, start, *found))
    assert expected
    same_rows(P.attack_chains(spark, folder), expected)


def test_chains_keep_to_their_order_and_their_day(spark):
    zero = datetime(2025, 6, 3, tzinfo=timezone.utc)

    def table(columns, *rows):
        return spark.createDataFrame([(host, zero + timedelta(minutes=m)) for host, m in rows], columns)

    logons = table("host string, rdp_time timestamp", ("a", 0), ("a", 30), ("b", 0), ("c", 0), ("d", 0))
    privileges = table("host string, at timestamp", ("a", 0), ("a", 31), ("b", 1440), ("c", 1441), ("d", -1))
    accounts = table("host string, at timestamp", ("a", 25), ("a", 200), ("b", 1440), ("c", 5))
    services = table("host string, at timestamp", ("a", 24), ("a", 1445), ("b", 1441))
    got = H.attack_chains(logons, privileges, accounts, services)
    minutes = [(r[0], *(None if t is None else (t - BF.micros(zero)) // (60 * BF.SECOND) for t in r[1:])) for r in plain_rows(got)]
    assert sorted(minutes, key=str) == [("a", 0, 0, 25, None), ("a", 30, 31, 200, 1445), ("b", 0, 1440, 1440, None)]


def _logins(folder):
    for partition, offset, d in _decoded(folder, "login_logs", "TargetUserName", "ComputerName", "src_ip", "geo", "success"):
        yield partition, offset, d, BF.event_time(d["timestamp"])


def test_impossible_travel(spark, folder):
    by_account = defaultdict(list)
    for partition, offset, d, at in _logins(folder):
        account, country = ((d[c] or "").strip(" ").lower() for c in ("TargetUserName", "geo"))
        if d["success"] is True and at is not None and account and country:
            by_account[account].append((at, partition, offset, d["src_ip"], d["geo"], country))
    expected = []
    for account, logins in by_account.items():
        logins.sort(key=lambda r: r[:3])
        for before, login in zip(logins, logins[1:]):
            if before[5] != login[5] and login[0] - before[0] <= HOUR:
                expected.append((account, login[1], login[2], login[3], login[4], login[0], before[3], before[4], before[0]))
    same_rows(P.impossible_travel(spark, folder), expected)


def test_travel_across_slots(spark):
    zero = datetime(2025, 6, 3, tzinfo=timezone.utc)
    rows = [("x", "de", 0), ("x", "us", 3599), ("x", "us", 3600), ("x", "de", 7200), ("x", "fr", 10801), ("y", "fr", 10802), ("y", "fr", 10803), ("y", "de", 10803)]
    logins = [(who, c, 0, k, "ip", c.upper(), zero + timedelta(seconds=s)) for k, (who, c, s) in enumerate(rows)]
    schema = "account string, country string, partition int, offset long, src_ip string, geo string, event_time timestamp"
    assert sorted(r.offset for r in H.impossible_travel(spark.createDataFrame(logins, schema)).collect()) == [1, 3, 7]


def test_alert_cases(spark, folder):
    signals = defaultdict(list)
    windows = defaultdict(list)
    for ip, start, end, *_ in BF.brute_force(folder):
        windows[ip].append((start, end))
    for d in BF.decoded(folder, "login_logs"):
        at = BF.event_time(d["timestamp"])
        if d["geo"] is not None and d["geo"] not in BF.ALLOWED:
            signals[d["ComputerName"]].append((at, 0, False))
        if d["success"] is False and at is not None and any(start <= at < end for start, end in windows[d["src_ip"]]):
            signals[d["ComputerName"]].append((at, 1, True))
    for row in BF.classify(folder, alerts_only=True):
        signals[row[3]].append((BF.event_time(row[1]), 2, row[7] == "critical"))
    for host, _, at, *_ in BF.correlate(folder):
        signals[host].append((at, 3, False))
    expected = []
    for host, found in signals.items():
        found = sorted(s for s in found if s[0] is not None)
        case = []
        for signal in [*found, None] if host is not None and found else []:
            if case and (signal is None or signal[0] - case[-1][0] > TEN_MINUTES):
                kinds = Counter(kind for _, kind, _ in case)
                severity = "critical" if any(critical for *_, critical in case) else "high"
                expected.append((host, case[0][0], case[-1][0], *(kinds[k] for k in range(4)), severity))
                case = []
            case.append(signal)
    assert len(expected) > 10
    same_rows(P.alert_cases(spark, folder), expected)


def _templates(starts):
    """``(program, template, starts, hosts, first, last)`` of ``(program, command, host, time)`` rows."""
    total, at_place, variety = Counter(), Counter(), defaultdict(set)
    split = [(program, re.findall(r"[^ \t\r\n]+", command or ""), host, at) for program, command, host, at in starts]
    for program, words, _, _ in split:
        total[program] += 1
        for place, word in enumerate(words):
            at_place[program, place, word] += 1
            variety[program, place].add(word)
    groups = defaultdict(list)
    for program, words, host, at in split:
        masked = ["<*>" if len(variety[program, p]) > 20 and at_place[program, p, w] * 100 < total[program] * 10 else w for p, w in enumerate(words)]
        groups[program, " ".join(masked)].append((host, at))
    return [
        (*key, len(rows), len({h for h, _ in rows if h is not None}), min((t for _, t in rows if t is not None), default=None), max((t for _, t in rows if t is not None), default=None))
        for key, rows in groups.items()
    ]


def test_command_templates(spark, folder):
    starts = [
        (d["NewProcessName"].split("\\")[-1].lower(), d["ProcessCommandLine"], d["ComputerName"], BF.event_time(d["timestamp"]))
        for d in BF.decoded(folder, "process_creation_logs") if d["NewProcessName"] is not None
    ]
    same_rows(P.command_templates(spark, folder), _templates(starts))


def test_only_rare_words_of_varied_places_are_masked(spark):
    commands = [f"ping\thost{k} -n 4" for k in range(25)] + ["ping gateway"] * 5 + [f"ping a{k % 20} x" for k in range(3)] + [None, " "]
    starts = [("ping.exe", command, "h", None) for command in commands] + [("other.exe", f"run {k}", None, None) for k in range(20)]
    got = H.command_templates(spark.createDataFrame(starts, "program string, command string, host string, event_time timestamp"))
    same_rows(got, _templates(starts))
    assert ("ping.exe", "ping <*> -n 4", 25, 1, None, None) in plain_rows(got)


def test_login_anomalies(spark, folder):
    logins = {}
    for partition, offset, d, at in _logins(folder):
        account = (d["TargetUserName"] or "").strip(" ").lower()
        if account:
            country = None if d["geo"] is None else d["geo"].strip(" ").lower()
            logins[partition, offset] = (account, d["ComputerName"], d["src_ip"], country, None if at is None else at // HOUR % 24)
    totals = Counter(login[0] for login in logins.values())
    times = Counter((login[0], k, login[k]) for login in logins.values() for k in range(1, 5))
    got = {(r["partition"], r["offset"]): r for r in P.login_anomalies(spark, folder).collect()}
    assert set(got) == set(logins)
    for key, login in logins.items():
        bits = [math.log2(totals[login[0]] / (times[login[0], k, login[k]] - 0.5)) for k in range(1, 5)]
        assert abs(got[key]["score"] - sum(bits)) < 0.002 and got[key]["logins"] == totals[login[0]]
        assert abs(bits[["host", "address", "country", "hour"].index(got[key]["most_unusual"])] - max(bits)) < 1e-9
