"""Reports over the whole history: attacking sources and how late events arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LATE_SECONDS = 60
VERY_LATE_SECONDS = 3600


def source_activity(failed: DataFrame, brute_force: DataFrame) -> DataFrame:
    """Per source address: failed logins, brute-force windows, distinct target hosts and countries.

    ``failed`` has one row per failed-login message (``src_ip, ComputerName,
    geo, event_time``); ``brute_force`` has one row per alert window. Distinct
    hosts and countries are counted in two steps, first per address and host
    (or country), so a scanner address that hits thousands of hosts is
    spread over many tasks before its per-address totals are summed.
    """
    totals = failed.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("failed_logins"),
        F.min("event_time").alias("first_failure"),
        F.max("event_time").alias("last_failure"),
    )
    hosts = (
        failed.filter(F.col("ComputerName").isNotNull())
        .groupBy("src_ip", "ComputerName")
        .agg(F.lit(1).alias("_one"))
        .groupBy(F.col("src_ip").alias("_hosts_ip"))
        .agg(F.count(F.lit(1)).alias("target_hosts"))
    )
    countries = (
        failed.filter(F.col("geo").isNotNull())
        .groupBy("src_ip", "geo")
        .agg(F.lit(1).alias("_one"))
        .groupBy(F.col("src_ip").alias("_geo_ip"))
        .agg(F.count(F.lit(1)).alias("countries"))
    )
    windows = brute_force.groupBy(F.col("src_ip").alias("_win_ip")).agg(
        F.count(F.lit(1)).alias("brute_force_windows")
    )
    ip = F.col("src_ip")
    joined = (
        totals.join(hosts, ip.eqNullSafe(F.col("_hosts_ip")), "left")
        .join(countries, ip.eqNullSafe(F.col("_geo_ip")), "left")
        .join(windows, ip.eqNullSafe(F.col("_win_ip")), "left")
    )
    return joined.select(
        "src_ip",
        "failed_logins",
        F.coalesce("brute_force_windows", F.lit(0)).cast("long").alias("brute_force_windows"),
        F.coalesce("target_hosts", F.lit(0)).cast("long").alias("target_hosts"),
        F.coalesce("countries", F.lit(0)).cast("long").alias("countries"),
        "first_failure",
        "last_failure",
    )


def _most_failures() -> list[Column]:
    return [F.desc("failed_logins"), F.asc_nulls_first("src_ip")]


def of_top_sources(failed: DataFrame, k: int = 20) -> DataFrame:
    """The failed logins of the ``k`` addresses with the most of them; ties go to the smaller address.

    The choice is a global top-k: Spark keeps ``k`` rows per task before the
    single final sort, so it never gathers all addresses in one place.
    """
    top = failed.groupBy("src_ip").agg(F.count("*").alias("failed_logins")).orderBy(*_most_failures()).limit(k)
    chosen = F.broadcast(top.select(F.col("src_ip").alias("_top_ip")))
    return failed.join(chosen, F.col("src_ip").eqNullSafe(F.col("_top_ip"))).drop("_top_ip")


def ranked_sources(activity: DataFrame) -> DataFrame:
    """A few addresses' activity with their ``rank`` by failed logins, from 1."""
    rank = F.row_number().over(Window.orderBy(*_most_failures())).cast("int")
    return activity.select(rank.alias("rank"), *activity.columns)


def arrival_lateness(events: DataFrame) -> DataFrame:
    """Per topic, how event time compares with arrival time.

    ``events`` has ``topic``, ``ingest_ts`` and ``event_time`` (null when the
    time is unreadable), one row per message. Returns ``messages``,
    ``unreadable``, ``early`` (event time after arrival), ``on_time``
    (arrival at most a minute after the event), ``late`` (over a minute),
    ``very_late`` (over an hour) and ``max_delay_seconds``.
    """
    delay = F.unix_micros("ingest_ts") - F.unix_micros("event_time")
    lag = events.withColumn("_delay", delay)
    return lag.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("event_time").isNull()).alias("unreadable"),
        F.count_if(F.col("_delay") < 0).alias("early"),
        F.count_if((F.col("_delay") >= 0) & (F.col("_delay") <= LATE_SECONDS * 1_000_000)).alias("on_time"),
        F.count_if(F.col("_delay") > LATE_SECONDS * 1_000_000).alias("late"),
        F.count_if(F.col("_delay") > VERY_LATE_SECONDS * 1_000_000).alias("very_late"),
        (F.max("_delay") / F.lit(1_000_000.0)).alias("max_delay_seconds"),
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def alerts_per_day(dated: DataFrame) -> DataFrame:
    """Alerts per alert topic and UTC day: ``alert_topic, day, alerts``.

    ``dated`` has ``alert_topic``, ``alert_time`` (the time the alert describes)
    and ``n``, the alerts that a row stands for; alerts whose time is
    unreadable count under a null day.
    """
    return dated.groupBy("alert_topic", utc_day(F.col("alert_time")).alias("day")).agg(F.sum("n").alias("alerts"))


HOST_ACTIVITY_COLUMNS = ["host", "rdp_logons", "privilege_events", "process_starts", "correlations", "first_rdp", "last_rdp"]


def host_activity(rdp: DataFrame, privileges: DataFrame, processes: DataFrame, correlations: DataFrame) -> DataFrame:
    """Per host: remote-desktop logons (and the first and last), privilege events,
    process starts and logon-privilege correlations.

    Each input has a ``host`` column and one row per message (``rdp`` also has
    ``rdp_time``), except ``correlations``, which has their number ``n`` per
    host. The four are stacked as rows of counts and summed per host, so a
    busy host is pre-aggregated on every task instead of being joined four ways.
    """
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    no_time = F.lit(None).cast("timestamp")

    def counts(df: DataFrame, column: str, first=no_time, last=no_time, n=one) -> DataFrame:
        values = {c: zero for c in HOST_ACTIVITY_COLUMNS[1:5]}
        values[column] = n
        return df.select("host", *[v.alias(c) for c, v in values.items()], first.alias("first_rdp"), last.alias("last_rdp"))

    stacked = (
        counts(rdp, "rdp_logons", F.col("rdp_time"), F.col("rdp_time"))
        .unionByName(counts(privileges, "privilege_events"))
        .unionByName(counts(processes, "process_starts"))
        .unionByName(counts(correlations, "correlations", n=F.col("n")))
    )
    return stacked.groupBy("host").agg(
        *[F.sum(c).cast("long").alias(c) for c in HOST_ACTIVITY_COLUMNS[1:5]],
        F.min("first_rdp").alias("first_rdp"),
        F.max("last_rdp").alias("last_rdp"),
    )
