"""Detection rules over decoded events.

Each rule is a function from DataFrame to DataFrame built only from Spark's
built-in expressions, so the same code runs on batch tables and on streams.
Rules take their constants (allow-list, rules, thresholds) as arguments with
the deployment defaults from ``vigilo.config``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilo.config import (
    ALLOWED_COUNTRIES,
    BRUTE_FORCE_ALERT_TYPE,
    BRUTE_FORCE_SEVERITY,
    BRUTE_FORCE_SLIDE,
    BRUTE_FORCE_THRESHOLD,
    BRUTE_FORCE_WINDOW,
    CORRELATION_ALERT_TYPE,
    CORRELATION_HORIZON_SECONDS,
    CORRELATION_SEVERITY,
    CORRELATION_TECHNIQUE,
    GEO_ALERT_TYPE,
    GEO_SEVERITY,
    PROCESS_RULES,
    PROCESS_SCHEMA,
    RDP_EVENT_CODE,
    RDP_LOGON_TYPE,
    UNMATCHED_SEVERITY,
    ProcessRule,
)
from vigilo.functions.time import parse_event_time

PROCESS_FIELDS = [f.name for f in PROCESS_SCHEMA.fields]
GEO_ALERT_COLUMNS = ["src_ip", "timestamp", "geo", "alert_type", "severity"]
WINDOW_COUNT_COLUMNS = ["src_ip", "start_time", "end_time", "failed_count"]
BRUTE_FORCE_ALERT_COLUMNS = WINDOW_COUNT_COLUMNS + ["alert_type", "severity"]
PROCESS_ALERT_COLUMNS = PROCESS_FIELDS + ["severity", "mitre_technique"]
CORRELATION_ALERT_COLUMNS = ["ComputerName", "rdp_time", "priv_time", "alert_type", "severity", "mitre_technique"]


def failed_logins(logins: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Logins whose ``success`` is the boolean false, with their parsed ``event_time``.

    ``EventCode`` is not consulted, and a null ``success`` is not a failure.
    Rows with unreadable times stay, with a null ``event_time``.
    """
    return logins.filter(F.col("success") == F.lit(False)).select(
        *keep,
        "src_ip",
        "ComputerName",
        "geo",
        "timestamp",
        parse_event_time("timestamp").alias("event_time"),
    )


def rdp_logons(
    logins: DataFrame,
    keep: Sequence[str] = ("partition", "offset"),
    event_code: str = RDP_EVENT_CODE,
    logon_type: str = RDP_LOGON_TYPE,
) -> DataFrame:
    """Successful remote-desktop logons: ``src_ip, ComputerName, rdp_time``.

    The decoded code and logon type must equal the given text exactly;
    ``success`` and ``geo`` are not consulted.
    """
    return logins.filter((F.col("EventCode") == event_code) & (F.col("LogonType") == logon_type)).select(
        *keep, "src_ip", "ComputerName", parse_event_time("timestamp").alias("rdp_time")
    )


def privilege_events(
    events: DataFrame, keep: Sequence[str] = ("partition", "offset"), time_alias: str = "priv_time"
) -> DataFrame:
    """Every event projected to its host and parsed time; no filter at all."""
    return events.select(*keep, "ComputerName", parse_event_time("timestamp").alias(time_alias))


def geo_violations(
    logins: DataFrame,
    allowed: Sequence[str] = ALLOWED_COUNTRIES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One country alert per login, failed or not, whose ``geo`` is set and not allowed.

    Countries compare exactly: ``usa``, ``"USA "`` and the empty string alert,
    a null or missing country does not.
    """
    geo = F.col("geo")
    return logins.filter(geo.isNotNull() & ~geo.isin(list(allowed))).select(
        *keep,
        "src_ip",
        "timestamp",
        "geo",
        F.lit(GEO_ALERT_TYPE).alias("alert_type"),
        F.lit(GEO_SEVERITY).alias("severity"),
    )


def _rule_index(rules: Sequence[ProcessRule], match_child: bool) -> Column:
    """Index of the last rule matching the row, or null; one CASE over the rules."""
    parent = F.lower(F.col("ProcessCreator"))
    child = F.lower(F.col("NewProcessName"))
    index: Column | None = None
    for i in reversed(range(len(rules))):
        cond = parent == F.lit(rules[i].parent.lower())
        if match_child:
            cond = cond & child.contains(rules[i].child_contains.lower())
        index = F.when(cond, F.lit(i)) if index is None else index.when(cond, F.lit(i))
    return index if index is not None else F.lit(None).cast("int")


def _tag_processes(
    processes: DataFrame, rules: Sequence[ProcessRule], match_child: bool, keep: Sequence[str]
) -> DataFrame:
    idx = _rule_index(rules, match_child)
    severities = F.array(*[F.lit(r.severity) for r in rules])
    techniques = F.array(*[F.lit(r.technique) for r in rules])
    tagged = processes.withColumn("_rule", idx)
    return tagged.select(
        *keep,
        *PROCESS_FIELDS,
        F.coalesce(F.get(severities, F.col("_rule")), F.lit(UNMATCHED_SEVERITY)).alias("severity"),
        F.get(techniques, F.col("_rule")).alias("mitre_technique"),
        "_rule",
    )


def classify_processes(
    processes: DataFrame,
    rules: Sequence[ProcessRule] = PROCESS_RULES,
    match_child: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tag every process start with ``severity`` and ``mitre_technique``.

    A rule matches when the lower-cased parent equals its parent name exactly
    (and, with ``match_child``, the lower-cased child path contains its child
    word). The last matching rule wins; no match gives ``low`` and null.
    """
    return _tag_processes(processes, rules, match_child, keep).drop("_rule")


def process_alerts(
    processes: DataFrame,
    rules: Sequence[ProcessRule] = PROCESS_RULES,
    match_child: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Process starts that match a rule, tagged by the last matching one."""
    classified = _tag_processes(processes, rules, match_child, keep)
    return classified.filter(F.col("_rule").isNotNull()).drop("_rule")


def failed_login_windows(
    failed: DataFrame,
    size: str = BRUTE_FORCE_WINDOW,
    slide: str | None = BRUTE_FORCE_SLIDE,
) -> DataFrame:
    """Failed logins per source address and event-time window.

    Windows are aligned to the epoch and hold ``start <= t < end``; with a
    slide shorter than the size each failure falls in several windows. Null
    addresses form their own group; failures without a time are left out.
    The map side keeps partial counts, so the shuffle carries one row per
    address and window per task, never the raw failures.
    """
    win = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    return (
        failed.filter(F.col("event_time").isNotNull())
        .groupBy("src_ip", win.alias("w"))
        .agg(F.count(F.lit(1)).alias("failed_count"))
        .select("src_ip", F.col("w.start").alias("start_time"), F.col("w.end").alias("end_time"), "failed_count")
    )


def brute_force_alerts(windows: DataFrame, threshold: int = BRUTE_FORCE_THRESHOLD) -> DataFrame:
    """Address windows with at least ``threshold`` failures, labelled as brute-force alerts."""
    return windows.filter(F.col("failed_count") >= threshold).select(
        *WINDOW_COUNT_COLUMNS,
        F.lit(BRUTE_FORCE_ALERT_TYPE).alias("alert_type"),
        F.lit(BRUTE_FORCE_SEVERITY).alias("severity"),
    )


def host_key(host: Column | str = "ComputerName") -> Column:
    """A host name reduced to compare different spellings of one machine.

    The part before the first dot, without hyphens, upper-cased:
    ``desktop7k2qx9a.corp.example.net`` and ``DESKTOP-7K2QX9A`` both give
    ``DESKTOP7K2QX9A``. Null stays null.
    """
    h = F.col(host) if isinstance(host, str) else host
    return F.upper(F.translate(F.substring_index(h, ".", 1), "-", ""))


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def correlate_logon_events(
    logons: DataFrame,
    events: DataFrame,
    horizon_seconds: int = CORRELATION_HORIZON_SECONDS,
    bucket_seconds: int | None = None,
    event_time: str = "priv_time",
) -> DataFrame:
    """Pair each logon with every event on the same host up to ``horizon_seconds`` later.

    The condition is ``rdp_time <= event_time <= rdp_time + horizon``, both
    ends inclusive, on an exact, non-null ``ComputerName``. Null times never
    pair.

    A plain equi-join on the host would compare every logon of a busy host
    with every one of its events. Instead both sides also join on a time
    bucket: each event falls in one bucket and each logon is sent to the
    buckets its horizon touches (two when the bucket equals the horizon).
    Every true pair meets in exactly one bucket, a hot host is split across
    its buckets, and the sort-merge join's skew handling splits any bucket
    that is still too large.
    """
    bucket_us = int((bucket_seconds or horizon_seconds) * 1_000_000)
    horizon_us = int(horizon_seconds * 1_000_000)
    left = logons.filter(F.col("ComputerName").isNotNull() & F.col("rdp_time").isNotNull()).select(
        "ComputerName",
        "rdp_time",
        F.explode(
            F.sequence(
                F.floor(_micros(F.col("rdp_time")) / bucket_us),
                F.floor((_micros(F.col("rdp_time")) + horizon_us) / bucket_us),
            )
        ).alias("_bucket"),
    )
    right = events.filter(F.col("ComputerName").isNotNull() & F.col(event_time).isNotNull()).select(
        "ComputerName",
        F.col(event_time).alias("priv_time"),
        F.floor(_micros(F.col(event_time)) / bucket_us).alias("_bucket"),
    )
    within = (F.col("priv_time") >= F.col("rdp_time")) & (
        _micros(F.col("priv_time")) <= _micros(F.col("rdp_time")) + horizon_us
    )
    return (
        left.join(right, ["ComputerName", "_bucket"], "inner")
        .filter(within)
        .select(
            "ComputerName",
            "rdp_time",
            "priv_time",
            F.lit(CORRELATION_ALERT_TYPE).alias("alert_type"),
            F.lit(CORRELATION_SEVERITY).alias("severity"),
            F.lit(CORRELATION_TECHNIQUE).alias("mitre_technique"),
        )
    )
