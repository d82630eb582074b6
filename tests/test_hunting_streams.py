"""Threat-hunting streams against plain-Python versions, also when stopped and resumed."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import brute_force as BF
import pandas as pd
import pyarrow.parquet as pq
from conftest import plain_rows, same_rows

from vigilo.plans import streams
from vigilo.sinks.streams import write_stream
from vigilo.sources.topics import read_topic_stream, read_topics_stream
from vigilo.streaming import hunting as H
from vigilo.streaming.detections import await_all

TWO_MINUTES, DAY = 120 * BF.SECOND, 86_400 * BF.SECOND
INDICATORS = [
    ("process_creation_logs", "attack_command", "ComputerName", "ProcessCommandLine", lambda t: any(w in t for w in ("psexec", "wmic", "lsass.exe", "schtasks", "-enc"))),
    ("user_create_logs", "admin_account", "ComputerName", "Privileges", lambda t: "local admin" in t),
    ("system_install_logs", "system_service", "AccountName", "Security ID", lambda t: t == "system"),
    ("registry_key_logs", "run_key", "ComputerName", "Object Name", lambda t: "run" in t.split("\\")),
]


def _indicators(folder):
    for topic, name, host, field, test in INDICATORS:
        for r in BF.messages(BF.load(folder, topic)):
            d = BF.decode(r["value"], [host, field, "timestamp"])
            if d[field] is not None and test(d[field].lower()):
                yield (topic, r["partition"], r["offset"], name, d[host], BF.event_time(d["timestamp"]), d[field])


def _slow_sources(folder):
    """By checking every trail."""
    failed = defaultdict(list)
    for _, _, ip, host, _, _, at in BF.failed_logins(folder):
        if at is not None:
            failed[ip].append((at, host))
    for ip, rows in failed.items():
        rows.sort(key=lambda r: r[0])
        for at, _ in rows:
            trail = [r for r in rows if at - DAY <= r[0] <= at]
            if len(trail) >= 5 and all(b[0] - a[0] >= TWO_MINUTES for a, b in zip(trail, trail[4:])):
                yield (ip, at, trail[0][0], len(trail), len({h for _, h in trail if h is not None}))
                break


def test_attack_indicators(spark, folder):
    expected = list(_indicators(folder))
    assert {"attack_command", "admin_account", "system_service"} <= {row[3] for row in expected}
    same_rows(streams.attack_indicators(spark, folder), expected)


def test_autostart_keys(spark):
    from vigilo.config import ENVELOPE_SCHEMA

    # Made-up registry messages.
    keys = [r"HKLM\\Software\\Microsoft\\Windows\\CurrentVersion\\Run", r"HKCU\\RUN\\x", r"HKLM\\RunOnce", r"HKLM\\Prune"]
    rows = [("registry_key_logs", 0, k, None, f'{{"Object Name": "{key}"}}'.encode()) for k, key in enumerate(keys)]
    alerts = H.attack_indicators(spark.createDataFrame([*rows, rows[0]], ENVELOPE_SCHEMA)).collect()
    assert sorted((r.offset, r.indicator, r.host) for r in alerts) == [(0, "run_key", None), (1, "run_key", None)]


def test_slow_brute_force(spark, folder):
    same_rows(streams.stream_slow_brute_force(spark, folder), _slow_sources(folder))


def test_sources_with_few_failures_need_no_data_frame_work(monkeypatch):
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def unexpected(_):
        raise AssertionError("a few failures were thinned out")

    monkeypatch.setattr(H, "_edges", unexpected)
    state, hour = State(), 60 * H._MINUTE
    part = pd.DataFrame({"partition": 0, "offset": range(4), "host": ["a", "b", None, "a"], "at": [3 * hour, hour, 2 * hour, 0]})
    assert list(H._follow_source(("10.0.0.1",), iter([part, part]), state)) == []
    late = pd.DataFrame({"partition": [0, 1], "offset": [3, 3], "host": ["a", "c"], "at": [0, 4 * hour]})
    (alert,) = H._follow_source(("10.0.0.1",), iter([late]), state)
    assert alert[["failed_count", "host_count"]].values.tolist() == [[5, 3]]
    assert state.get[0] and list(H._follow_source(("10.0.0.1",), iter([late]), state)) == []


def test_dropping_the_middle_of_bursts_changes_no_trail():
    rng = random.Random(3)
    found = 0
    for _ in range(400):
        at = sorted(rng.choice([0, DAY // 2, DAY, 2 * DAY]) + rng.randrange(rng.choice([TWO_MINUTES, DAY])) for _ in range(rng.randrange(30)))
        hosts = [rng.choice(["a", "b", None]) for _ in at]
        expected = H.first_slow_trail(at, hosts)
        rows = pd.DataFrame({"src_ip": None, "partition": 0, "offset": range(len(at)), "host": hosts, "at": at})
        kept = H._edges(pd.concat([rows, rows]))
        assert H.first_slow_trail(kept["at"].tolist(), kept["host"].tolist()) == expected
        found += expected is not None
    assert 50 < found < 350


def _in_two_runs(spark, source, target, topic, alerts, root):
    """The topic arrives in two files, of which the second repeats some of the first, with a stop between them."""
    os.makedirs(target)
    table = pq.read_table(f"{source}/{topic}.parquet").sort_by("ingest_ts")
    half = len(table) // 2
    for name, part in (("1", table.slice(0, half)), ("2", table.slice(half - 50))):
        pq.write_table(part, f"{target}/{name}.parquet")
        query = write_stream(alerts(), f"{root}/sink", f"{root}/checkpoint", available_now=True)
        await_all([query])
    return spark.read.schema(alerts().schema).parquet(f"{root}/sink")


def test_indicators_resume_without_loss_or_repeats(spark, folder, scratch_dir):
    target = f"{scratch_dir}/topics/process_creation_logs.parquet"

    def alerts():
        return H.attack_indicators(read_topics_stream(spark, f"{scratch_dir}/topics", ["process_creation_logs"]))

    got = _in_two_runs(spark, folder, target, "process_creation_logs", alerts, scratch_dir)
    same_rows(got, [row for row in _indicators(folder) if row[0] == "process_creation_logs"])


def test_slow_sources_are_reported_once_over_a_restart(spark, folder, scratch_dir):
    target = f"{scratch_dir}/login_logs.parquet"
    got = plain_rows(_in_two_runs(spark, folder, target, "login_logs", lambda: H.slow_brute_force(read_topic_stream(spark, target)), scratch_dir))
    sources = [row[0] for row in got]
    assert len(set(sources)) == len(sources)
    assert {row[0] for row in _slow_sources(folder)} <= set(sources)
