"""Threat hunting on streams: attack traces in single messages, and slow password guessing.

Both raise each alert once, however often its message is delivered, and resume
from their checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vigilo.config import INSTALL_TOPIC, MESSAGE_KEY, PROCESS_TOPIC, REGISTRY_TOPIC, USER_CREATE_TOPIC
from vigilo.functions.time import parse_event_time
from vigilo.operators.decode import decode_events, decode_logins
from vigilo.operators.detections import failed_logins

#: Parts of command lines that attack tools leave.
ATTACK_COMMANDS = ["psexec", "wmic", "lsass.exe", "schtasks", "-enc"]

_MINUTE = 60_000_000
BURST_MICROS = 2 * _MINUTE
TRAIL_MICROS = 24 * 60 * _MINUTE
#: Failures of a trail, and of a burst that makes it the business of the brute-force rule.
LEAST_FAILURES = 5
#: How much older than its source's newest failure one may be and still join a trail.
LATENESS_MICROS = 2 * TRAIL_MICROS
SLOW_COLUMNS = "src_ip string, detected_at timestamp, first_failure timestamp, failed_count long, host_count long"


def _indicators() -> dict[str, tuple[str, str, str, Column]]:
    """By topic: the indicator's name, the host field, the tested field, and the test of its lower-cased text."""
    text = F.lower("evidence")
    command = F.lit(False)
    for part in ATTACK_COMMANDS:
        command = command | text.contains(part)
    return {
        PROCESS_TOPIC: ("attack_command", "ComputerName", "ProcessCommandLine", command),
        USER_CREATE_TOPIC: ("admin_account", "ComputerName", "Privileges", text.contains("local admin")),
        INSTALL_TOPIC: ("system_service", "AccountName", "Security ID", text == "system"),
        REGISTRY_TOPIC: ("run_key", "ComputerName", "Object Name", F.array_contains(F.split(text, r"\\"), "run")),
    }


def attack_indicators(records: DataFrame) -> DataFrame:
    """Alerts on attack tools, new local administrators, SYSTEM services and autostart keys in a stream of envelopes."""
    alerts = None
    for topic, (name, host, field, test) in _indicators().items():
        schema = T.StructType([T.StructField(f, T.StringType()) for f in (host, "timestamp", field)])
        decoded = decode_events(records.where(F.col("topic") == topic), schema, MESSAGE_KEY)
        found = decoded.select(
            *MESSAGE_KEY, F.lit(name).alias("indicator"), F.col(host).alias("host"),
            parse_event_time("timestamp").alias("event_time"), F.col(field).alias("evidence"),
        ).where(test)
        alerts = found if alerts is None else alerts.unionByName(found)
    return alerts.dropDuplicates(MESSAGE_KEY)


def _edges(failures: pd.DataFrame) -> pd.DataFrame:
    """The failures that trails can depend on: the first and last few of each address and two minutes, each message once.

    A trail over more of them holds a burst whichever are left.
    """
    failures = failures.drop_duplicates(["partition", "offset"]).sort_values("at", kind="stable")
    slots = failures.groupby(["src_ip", failures["at"] // BURST_MICROS], dropna=False, sort=False)
    few = (slots.cumcount() < LEAST_FAILURES) | (slots.cumcount(ascending=False) < LEAST_FAILURES)
    return failures[few]


def first_slow_trail(times: list[int], hosts: list[str | None]) -> tuple[int, int, int, int] | None:
    """The earliest slow trail in failures ordered by time: ``(detected_at, first_failure, failures, hosts)``.

    A trail is all failures of the 24 hours up to one of them. It is slow with
    ``LEAST_FAILURES`` or more, of which no such number lies within two minutes.
    """
    start, burst = 0, -1
    for end, at in enumerate(times):
        if end >= LEAST_FAILURES - 1 and at - times[end - LEAST_FAILURES + 1] < BURST_MICROS:
            burst = end - LEAST_FAILURES + 1
        if end + 1 < len(times) and times[end + 1] == at:
            continue
        while at - times[start] > TRAIL_MICROS:
            start += 1
        if end - start + 1 >= LEAST_FAILURES and burst < start:
            return at, times[start], end - start + 1, len({host for host in hosts[start : end + 1] if host is not None})
    return None


def _follow_source(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    columns = ["partition", "offset", "host", "at"]
    reported, *kept = state.get if state.exists else (False, [], [], [], [])
    if reported:
        return
    failures = list(zip(*kept, strict=True))
    for part in parts:
        failures += zip(*(part[c].tolist() for c in columns), strict=True)
        # Most sources fail a few times only. Plain lists are many times faster for them than data frames.
        if len(failures) > 2 * LEAST_FAILURES:
            edges = _edges(pd.DataFrame(failures, columns=columns).assign(src_ip=""))
            failures = list(zip(*(edges[c].tolist() for c in columns), strict=True))
    messages = {failure[:2]: failure for failure in reversed(failures)}
    failures = sorted(messages.values(), key=lambda failure: failure[3])
    trail = first_slow_trail([at for *_, at in failures], [host for _, _, host, _ in failures])
    if trail:
        state.update((True, [], [], [], []))
        detected, first = (pd.Timestamp(t, unit="us", tz="UTC") for t in trail[:2])
        yield pd.DataFrame({"src_ip": [key[0]], "detected_at": [detected], "first_failure": [first], "failed_count": [trail[2]], "host_count": [trail[3]]})
    else:
        oldest = max((at for *_, at in failures), default=0) - TRAIL_MICROS - LATENESS_MICROS
        recent = [failure for failure in failures if failure[3] >= oldest]
        state.update((False, *([failure[i] for failure in recent] for i in range(len(columns)))))


def slow_brute_force(logins: DataFrame) -> DataFrame:
    """Sources that guess passwords over a day without a burst, from a stream of login envelopes.

    Each source is reported once, for its earliest slow trail among the messages
    there are. A source keeps at most ten failures of any two minutes, so that a
    scanner's state stays small, and only its last days.
    """
    failed = failed_logins(decode_logins(logins, keep=("partition", "offset"))).where("event_time IS NOT NULL")
    narrow = failed.select("src_ip", "partition", "offset", F.col("ComputerName").alias("host"), F.unix_micros("event_time").alias("at"))
    edges = narrow.mapInPandas(lambda parts: map(_edges, parts), narrow.schema)
    kept = "reported boolean, partitions array<int>, offsets array<long>, hosts array<string>, times array<long>"
    return edges.groupBy("src_ip").applyInPandasWithState(_follow_source, SLOW_COLUMNS, kept, "append", GroupStateTimeout.NoTimeout)
