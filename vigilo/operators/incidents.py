"""What surrounds an alert: events after a logon, merged attack windows, and hosts within reach.

Busy hosts and scanning addresses are split by time, so none of these views
gathers one of them in a single task, and none builds pairs only to count them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.config import CORRELATION_HORIZON_SECONDS
from vigilo.operators.detections import brute_force_alerts, failed_login_windows
from vigilo.plans.workspace import written

# Alert windows start and end on multiples of this.
SLOT_SECONDS = 30
BREACH_SECONDS = 600
# A remote execution: psexec, with or without .exe, and the host after two backslashes.
REMOTE_EXECUTION = r"^(?i:psexec(\.exe)?) +\\\\([^ ]+)"


def _slot(time: Column | str, seconds: int) -> Column:
    return F.floor(F.unix_micros(time) / (seconds * 1_000_000))


def count_following(
    logons: DataFrame,
    events: DataFrame,
    group: Sequence[str],
    kinds: Sequence[str],
    horizon_seconds: int = CORRELATION_HORIZON_SECONDS,
) -> DataFrame:
    """Per ``group`` of logons, the events of each kind on the same host up to ``horizon_seconds`` later.

    ``logons`` has ``ComputerName``, ``rdp_time`` and the ``group`` columns;
    ``events`` has ``ComputerName``, ``event_time`` and ``kind``. Returns the
    group columns and one count per name in ``kinds``. An event that follows
    several logons counts for each. Logons without host or time count 0.

    Time is cut into slots as long as the horizon, so a logon's horizon is the
    end of one slot and the start of the next. Both parts are read off
    running counts within host and slot: the work grows with the rows, not
    with the pairs.
    """
    width = horizon_seconds * 1_000_000
    placed = F.col("ComputerName").isNotNull() & F.col("rdp_time").isNotNull()
    zeros = [F.lit(0).cast("long").alias(k) for k in kinds]
    start = F.unix_micros("rdp_time")
    # At equal times a start comes before the events and an end after them, as both ends are inclusive.
    edges = F.array(
        F.struct(start.alias("at"), F.lit(0).alias("turn")), F.struct((start + width).alias("at"), F.lit(2).alias("turn"))
    )
    keyed = logons.select("ComputerName", "rdp_time", F.struct(*group).alias("group"))
    ends = keyed.where(placed).select("ComputerName", "group", F.inline(edges)).select("*", *zeros)
    seen = events.where("ComputerName IS NOT NULL AND event_time IS NOT NULL").select(
        "ComputerName",
        F.lit(None).cast(keyed.schema["group"].dataType).alias("group"),
        F.unix_micros("event_time").alias("at"),
        F.lit(1).alias("turn"),
        *[(F.col("kind") == k).cast("long").alias(k) for k in kinds],
    )
    rows = ends.unionByName(seen).withColumn("slot", F.floor(F.col("at") / width))
    whole = Window.partitionBy("ComputerName", "slot")
    so_far = whole.orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = rows.select(
        "group",
        "turn",
        *[
            F.when(F.col("turn") == 0, F.sum(k).over(whole) - F.sum(k).over(so_far)).otherwise(F.sum(k).over(so_far)).alias(k)
            for k in kinds
        ],
    ).where("turn <> 1")
    unplaced = keyed.where(~placed).select("group", *zeros)
    totals = parts.drop("turn").unionByName(unplaced).groupBy("group").agg(*[F.sum(k).alias(k) for k in kinds])
    return totals.select("group.*", *kinds)


def brute_force_incidents(logins: DataFrame) -> DataFrame:
    """Brute-force alert windows of one address that overlap or touch, merged into one incident each.

    ``logins`` has one row per login message: ``src_ip, ComputerName, success,
    event_time``. Returns ``src_ip, first_failure, last_failure, alert_count,
    failed_count, host_count`` and ``breach_time``, the first successful login
    from the address between the first failure and ten minutes after the last.
    A null address is an address of its own.
    """
    timed = logins.where("event_time IS NOT NULL")
    failed = timed.where("success = false").select("src_ip", "ComputerName", "event_time")
    in_order = Window.partitionBy("src_ip").orderBy("start_time")
    apart = F.coalesce(F.col("start_time") > F.lag("end_time").over(in_order), F.lit(True))
    windows = (
        brute_force_alerts(failed_login_windows(failed))
        .withColumn("starts", apart.cast("int"))
        .select("src_ip", "start_time", "end_time", F.sum("starts").over(in_order).alias("incident"))
    )
    windows = written(windows, "brute_force_windows")
    alerts = windows.groupBy(F.col("src_ip").alias("alert_ip"), F.col("incident").alias("alert_incident")).agg(
        F.count("*").alias("alert_count")
    )

    covered = F.sequence(_slot("start_time", SLOT_SECONDS), _slot("end_time", SLOT_SECONDS) - 1)
    slots = windows.select(F.col("src_ip").alias("slot_ip"), "incident", F.explode(covered).alias("slot")).distinct()
    inside = failed.join(
        slots, F.col("src_ip").eqNullSafe(F.col("slot_ip")) & (_slot("event_time", SLOT_SECONDS) == F.col("slot"))
    )
    by_host = inside.groupBy("src_ip", "incident", "ComputerName").agg(
        F.count("*").alias("n"), F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    incidents = by_host.groupBy("src_ip", "incident").agg(
        F.min("first").alias("first_failure"),
        F.max("last").alias("last_failure"),
        F.sum("n").alias("failed_count"),
        F.count("ComputerName").alias("host_count"),
    )
    incidents = written(incidents, "brute_force_incidents")

    until = F.col("last_failure") + F.make_dt_interval(secs=F.lit(BREACH_SECONDS))
    watched = F.sequence(_slot("first_failure", BREACH_SECONDS), _slot(until, BREACH_SECONDS))
    spans = incidents.select(
        F.col("src_ip").alias("breach_ip"), F.col("incident").alias("breach_incident"), "first_failure", until.alias("until"),
        F.explode(watched).alias("slot"),
    )
    breaches = (
        timed.where("success = true")
        .select("src_ip", "event_time")
        .join(spans, F.col("src_ip").eqNullSafe(F.col("breach_ip")) & (_slot("event_time", BREACH_SECONDS) == F.col("slot")))
        .where("event_time BETWEEN first_failure AND until")
        .groupBy("breach_ip", "breach_incident")
        .agg(F.min("event_time").alias("breach_time"))
    )
    same_alerts = F.col("src_ip").eqNullSafe(F.col("alert_ip")) & (F.col("incident") == F.col("alert_incident"))
    same_breach = F.col("src_ip").eqNullSafe(F.col("breach_ip")) & (F.col("incident") == F.col("breach_incident"))
    return (
        incidents.join(alerts, same_alerts)
        .join(breaches, same_breach, "left")
        .select("src_ip", "first_failure", "last_failure", "alert_count", "failed_count", "host_count", "breach_time")
    )


def remote_executions(processes: DataFrame) -> DataFrame:
    """Process starts that run a command on another host: ``source, target, at``."""
    target = F.regexp_extract("ProcessCommandLine", REMOTE_EXECUTION, 2)
    found = processes.select(F.col("ComputerName").alias("source"), target.alias("target"), F.col("event_time").alias("at"))
    return found.where("target <> '' AND source IS NOT NULL AND at IS NOT NULL")


def reachable_hosts(entries: DataFrame, executions: DataFrame) -> DataFrame:
    """Every host an intruder could have reached, and when first: ``host, reached_at, is_entry``.

    ``entries`` (``host, at``) are logons from outside. An execution (``source,
    target, at``) reaches its target if its source was reached by then. Each
    pass follows only the hosts whose time has just improved, so passes are as
    many as the longest chain.
    """
    executions = written(executions.distinct(), "remote_executions")
    entered = entries.where("host IS NOT NULL AND at IS NOT NULL").groupBy("host").agg(F.min("at").alias("reached_at"))
    reached = written(entered.withColumn("is_entry", F.lit(True)), "reached_hosts")
    newest = reached
    while not newest.isEmpty():
        onward = (
            executions.join(newest, (F.col("source") == F.col("host")) & (F.col("at") >= F.col("reached_at")))
            .groupBy("target")
            .agg(F.min("at").alias("next_at"))
        )
        earlier = onward.join(reached, F.col("target") == F.col("host"), "left").where("reached_at IS NULL OR next_at < reached_at")
        newest = written(
            earlier.select(F.col("target").alias("host"), F.col("next_at").alias("reached_at"), F.lit(False).alias("is_entry")),
            "reached_hosts",
        )
        kept = reached.join(newest.select("host"), "host", "left_anti")
        reached = written(kept.unionByName(newest), "reached_hosts")
    return reached
