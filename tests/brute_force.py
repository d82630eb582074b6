"""Plain-Python versions of the jobs, for checking Spark results on small tables.

Everything here works row by row on Python objects read with pyarrow: no
Spark, no shared code with the library. Times are microseconds since the
epoch (UTC) so results compare without time-zone conversions.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

TOPICS = [
    "login_logs",
    "process_creation_logs",
    "privileges_logs",
    "system_install_logs",
    "user_create_logs",
    "registry_key_logs",
]
LOGIN_FIELDS = ["EventCode", "timestamp", "event_type", "ComputerName", "src_ip", "geo", "success", "LogonType"]
PROCESS_FIELDS = [
    "EventCode",
    "timestamp",
    "event_type",
    "ComputerName",
    "NewProcessName",
    "ProcessCreator",
    "ProcessCommandLine",
]
PRIVILEGE_FIELDS = ["EventCode", "timestamp", "event_type", "ComputerName", "AccountName", "Privilege"]
FIELDS = {"login_logs": LOGIN_FIELDS, "process_creation_logs": PROCESS_FIELDS, "privileges_logs": PRIVILEGE_FIELDS}
ALLOWED = {"USA", "Germany", "Netherlands", "India", "Singapore", "Egypt"}
RULES = [
    ("winword.exe", "powershell", "high", "T1059.001 - PowerShell (Possible phishing macro execution)"),
    ("excel.exe", "cmd", "high", "T1059.003 - Command Shell (Macro execution)"),
    ("chrome.exe", "psexec", "critical", "T1569.002 - Service Execution (Possible lateral movement)"),
    ("explorer.exe", "temp", "high", "T1036 - Masquerading (Execution from Temp directory)"),
]
CATALOG = [
    ("login_logs", "User Login Events"),
    ("process_creation_logs", "Process Creation Events"),
    ("system_install_logs", "Software Install Events"),
    ("user_create_logs", "User Account Creation"),
    ("proc_login", "Suspicious Process Logins"),
    ("geo_login", "Suspicious Geolocation Alerts"),
    ("proc_exec", "Suspicious Process Execution"),
]
ALERT_TOPICS = {"proc_login", "geo_login", "proc_exec"}
MONITORED = ["login_logs", "process_creation_logs", "system_install_logs", "user_create_logs"]
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
SECOND = 1_000_000
TIME_RE = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?", re.ASCII)


def micros(dt: datetime) -> int:
    return (dt - EPOCH) // timedelta(microseconds=1)


def load(folder: str, topic: str) -> list[dict]:
    """Rows of one topic table as dicts, ``ingest_ts`` in microseconds."""
    table = pq.read_table(f"{folder}/{topic}.parquet")
    rows = table.to_pylist()
    for r in rows:
        r["ingest_ts"] = micros(r["ingest_ts"])
    return rows


def messages(rows: list[dict]) -> list[dict]:
    """One row per (topic, partition, offset)."""
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def _reject_constant(name):
    raise ValueError(name)


def _pairs_last(pairs):
    return dict(pairs)


class _Repeated(Exception):
    pass


def _pairs_unique(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise _Repeated()
    return dict(pairs)


def text_of(value: bytes | None) -> str | None:
    if value is None:
        return None
    try:
        return value.decode("utf-8")
    except UnicodeDecodeError:
        return None


def parse(value: bytes | None, unique: bool):
    """(ok, parsed value) for a body; repeated keys fail only when ``unique``."""
    text = text_of(value)
    if text is None:
        return False, None
    try:
        hook = _pairs_unique if unique else _pairs_last
        return True, json.loads(text, object_pairs_hook=hook, parse_constant=_reject_constant)
    except (ValueError, _Repeated):
        return False, None


def status(value: bytes | None) -> str:
    if value is None:
        return "null_body"
    if text_of(value) is None:
        return "bad_utf8"
    ok, v = parse(value, unique=True)
    if not ok:
        return "not_json"
    if not isinstance(v, dict):
        return "not_object"
    return "ok"


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def decode(value: bytes | None, fields: list[str]) -> dict:
    """Declared fields of an object body, last repeated key winning; all None otherwise."""
    ok, v = parse(value, unique=False)
    if not ok or not isinstance(v, dict):
        return {f: None for f in fields}
    out = {}
    for f in fields:
        x = v.get(f)
        if f == "success":
            out[f] = x if isinstance(x, bool) else None
        else:
            out[f] = _as_text(x)
    return out


def event_time(text) -> int | None:
    if not isinstance(text, str) or not TIME_RE.fullmatch(text):
        return None
    t = text.replace(" ", "T", 1)
    zone = timezone.utc
    if t.endswith("Z"):
        t = t[:-1]
    elif t[-6] in "+-":
        sign = 1 if t[-6] == "+" else -1
        hh, mm = int(t[-5:-3]), int(t[-2:])
        if hh > 18 or mm > 59 or (hh == 18 and mm > 0):
            return None
        zone = timezone(sign * timedelta(hours=hh, minutes=mm))
        t = t[:-6]
    try:
        if "." in t:
            base, frac = t.split(".")
            dt = datetime.strptime(base, "%Y-%m-%dT%H:%M:%S").replace(microsecond=int(frac.ljust(6, "0")))
        else:
            dt = datetime.strptime(t, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    return micros(dt.replace(tzinfo=zone))


def decoded(folder: str, topic: str) -> list[dict]:
    rows = messages(load(folder, topic))
    out = []
    for r in rows:
        d = decode(r["value"], FIELDS[topic])
        d.update(partition=r["partition"], offset=r["offset"], ingest_ts=r["ingest_ts"])
        out.append(d)
    return out


# Detections


def failed_logins(folder):
    return [
        (d["partition"], d["offset"], d["src_ip"], d["ComputerName"], d["geo"], d["timestamp"], event_time(d["timestamp"]))
        for d in decoded(folder, "login_logs")
        if d["success"] is False
    ]


def rdp_logons(folder):
    return [
        (d["partition"], d["offset"], d["src_ip"], d["ComputerName"], event_time(d["timestamp"]))
        for d in decoded(folder, "login_logs")
        if d["EventCode"] == "4624" and d["LogonType"] == "10"
    ]


def privilege_events(folder, topic="privileges_logs"):
    return [(d["partition"], d["offset"], d["ComputerName"], event_time(d["timestamp"])) for d in decoded(folder, topic)]


def geo_violations(folder):
    return [
        (d["src_ip"], d["timestamp"], d["geo"], "geo_violation", "high")
        for d in decoded(folder, "login_logs")
        if d["geo"] is not None and d["geo"] not in ALLOWED
    ]


def classify(folder, match_child=False, alerts_only=False):
    out = []
    for d in decoded(folder, "process_creation_logs"):
        sev, tech = "low", None
        parent = d["ProcessCreator"].lower() if d["ProcessCreator"] is not None else None
        child = d["NewProcessName"].lower() if d["NewProcessName"] is not None else None
        matched = False
        for p, c, s, t in RULES:
            if parent == p and (not match_child or (child is not None and c in child)):
                sev, tech, matched = s, t, True
        if alerts_only and not matched:
            continue
        out.append(tuple(d[f] for f in PROCESS_FIELDS) + (sev, tech))
    return out


def correlate(folder, other="privileges_logs"):
    logons = [r for r in rdp_logons(folder) if r[3] is not None and r[4] is not None]
    events = [e for e in privilege_events(folder, other) if e[2] is not None and e[3] is not None]
    by_host = defaultdict(list)
    for e in events:
        by_host[e[2]].append(e[3])
    out = []
    for _, _, _, host, t in logons:
        for p in by_host.get(host, []):
            if t <= p <= t + 600 * SECOND:
                out.append((host, t, p, "rdp_privilege_correlation", "high", "T1078"))
    return out


def windows(folder, size=120, slide=30):
    counts = Counter()
    for _, _, ip, _, _, _, t in failed_logins(folder):
        if t is None:
            continue
        s = slide * SECOND
        last = (t // s) * s
        start = last
        while start > t - size * SECOND:
            counts[(ip, start)] += 1
            start -= s
    return [(ip, st, st + size * SECOND, n) for (ip, st), n in counts.items()]


def brute_force(folder):
    return [w + ("bruteforce_attempt", "critical") for w in windows(folder) if w[3] >= 5]


# Monitor


def suspicious(topic, value) -> bool:
    if topic in ALERT_TOPICS:
        return True
    ok, v = parse(value, unique=True)
    return ok and isinstance(v, dict) and v.get("severity") in ("high", "critical")


def monitored_messages(folder, topics=MONITORED):
    return [r for t in topics for r in messages(load(folder, t))]


def latest(rows, n=100):
    by_topic = defaultdict(list)
    for r in rows:
        by_topic[r["topic"]].append(r)
    out = []
    for rs in by_topic.values():
        rs.sort(key=lambda r: (r["ingest_ts"], r["partition"], r["offset"]), reverse=True)
        out.extend(rs[:n])
    return out


def summary(rows):
    total, susp = Counter(), Counter()
    for r in rows:
        total[r["topic"]] += 1
        susp[r["topic"]] += suspicious(r["topic"], r["value"])
    return [(t, name, i + 1, total[t], susp[t], susp[t] == 0) for i, (t, name) in enumerate(CATALOG)]


def rate(s, t):
    if t == 0:
        return None
    q = 100 * s / t
    return round(q)


def decode_quality(folder):
    out = []
    for t in TOPICS:
        rows = load(folder, t)
        msgs = messages(rows)
        invalid = no_time = 0
        for r in msgs:
            if status(r["value"]) != "ok":
                invalid += 1
            else:
                _, v = parse(r["value"], unique=True)
                ts = v.get("timestamp")
                if not isinstance(ts, str) or event_time(ts) is None:
                    no_time += 1
        out.append((t, len(rows), len(msgs), invalid, no_time))
    return out


def encode(obj_items) -> dict:
    return {k: v for k, v in obj_items if v is not None}


def iso_ms(us: int) -> str:
    dt = EPOCH + timedelta(microseconds=us)
    return dt.strftime("%Y-%m-%dT%H:%M:%S.") + f"{dt.microsecond // 1000:03d}Z"


def host_key(host):
    if host is None:
        return None
    return host.split(".")[0].replace("-", "").upper()


def correlate_normalized(folder):
    logons = [(host_key(r[3]), r[4]) for r in rdp_logons(folder) if r[3] is not None and r[4] is not None]
    events = [(host_key(e[2]), e[3]) for e in privilege_events(folder) if e[2] is not None and e[3] is not None]
    by_host = defaultdict(list)
    for h, p in events:
        by_host[h].append(p)
    return [
        (h, t, p, "rdp_privilege_correlation", "high", "T1078")
        for h, t in logons
        for p in by_host.get(h, [])
        if t <= p <= t + 600 * SECOND
    ]
