"""Batch jobs over a folder of landed topic tables.

Each job takes a session and the folder holding one Parquet table per topic
(``login_logs.parquet``, ...), and returns its result as a DataFrame without
collecting anything. Jobs follow one pattern: decode, filter and project
first, then merge landed copies, so that the only wide shuffle moves the
narrow rows a job keeps. Jobs that write (landing, validation) write under
the session's shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilo.config import (
    ALLOWED_COUNTRIES,
    BRUTE_FORCE_ALERT_TOPIC,
    CORRELATION_ALERT_TOPIC,
    EVENT_TOPICS,
    GEO_ALERT_TOPIC,
    INSTALL_TOPIC,
    LOGIN_TOPIC,
    MESSAGE_KEY,
    MONITORED_TOPICS,
    PRIVILEGE_TOPIC,
    PROCESS_ALERT_TOPIC,
    PROCESS_TOPIC,
    USER_CREATE_TOPIC,
)
from vigilo.functions.json import member_string, with_body_json
from vigilo.functions.time import parse_event_time
from vigilo.operators import decode as D
from vigilo.operators import detections as R
from vigilo.operators import encode as E
from vigilo.operators import incidents as I
from vigilo.operators import monitor as M
from vigilo.operators import quality as Q
from vigilo.operators import reports as REP
from vigilo.operators.events import EVENT_SCHEMA
from vigilo.plans.workspace import run_dir, written
from vigilo.sinks.tables import land_events
from vigilo.sinks.tables import land_topics as land_into
from vigilo.sinks.tables import split_by_status
from vigilo.sources.topics import read_topic as read_landed
from vigilo.sources.topics import read_topics as read_landed_topics
from vigilo.sources.topics import topic_path

# Envelope columns that identify a message within one topic.
PO = ("partition", "offset")

# Where new accounts and installed services name their host and time.
ACCOUNT_SCHEMA = T.StructType([T.StructField("ComputerName", T.StringType()), T.StructField("timestamp", T.StringType())])
SERVICE_SCHEMA = T.StructType([T.StructField("AccountName", T.StringType()), T.StructField("timestamp", T.StringType())])


def _topic(spark: SparkSession, source_dir: str, topic: str) -> DataFrame:
    return read_landed(spark, topic_path(source_dir, topic))


def _logins(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.decode_logins(_topic(spark, source_dir, LOGIN_TOPIC), keep=PO)


def _processes(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.decode_processes(_topic(spark, source_dir, PROCESS_TOPIC), keep=PO)


def _privileges(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.decode_privileges(_topic(spark, source_dir, PRIVILEGE_TOPIC), keep=PO)


def _monitored(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed_topics(spark, source_dir, MONITORED_TOPICS)


def _all_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed_topics(spark, source_dir, EVENT_TOPICS)


# Sources and landing ------------------------------------------------------


def read_topic(spark: SparkSession, source_dir: str) -> DataFrame:
    """The login topic exactly as landed, copies included."""
    return read_landed(spark, topic_path(source_dir, LOGIN_TOPIC))


def read_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    """All six topics as one envelope relation, copies included."""
    return read_landed_topics(spark, source_dir, EVENT_TOPICS)


def land_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the six topics into one message table, one row per bus message."""
    path = run_dir(spark, "land_topics") + "/messages"
    return land_into(read_topics(spark, source_dir), path)


def validate_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status of every message; usable ones go to a clean table, the rest to quarantine."""
    root = run_dir(spark, "validate_records")
    clean, quarantine = split_by_status(
        _all_topics(spark, source_dir), root + "/clean", root + "/quarantine", root + "/checked"
    )
    ok = clean.select(*MESSAGE_KEY, F.lit("ok").alias("status"))
    return ok.unionByName(quarantine.select(*MESSAGE_KEY, "status"))


def unified_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usable messages of all topics as one table of typed events; the rest goes to quarantine."""
    root = run_dir(spark, "unified_events")
    events, _ = land_events(_all_topics(spark, source_dir), root + "/events", root + "/quarantine", root + "/checked")
    return events.select(*[name for name in EVENT_SCHEMA.fieldNames() if name != "ingest_ts"])


def record_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status of every message of the six topics, computed without writing."""
    return Q.validate_records(_all_topics(spark, source_dir))


def decode_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per topic: landed rows, messages, unusable bodies and objects without a readable time."""
    return Q.decode_quality(_all_topics(spark, source_dir))


# Decoding -----------------------------------------------------------------


def decode_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Login messages decoded into their eight declared fields, one row per message."""
    return D.distinct_messages(D.decode_logins(_topic(spark, source_dir, LOGIN_TOPIC)))


def decode_processes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Process-start messages decoded into their seven declared fields, one row per message."""
    return D.distinct_messages(D.decode_processes(_topic(spark, source_dir, PROCESS_TOPIC)))


def decode_privileges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Privilege messages decoded into their six declared fields, one row per message."""
    return D.distinct_messages(D.decode_privileges(_topic(spark, source_dir, PRIVILEGE_TOPIC)))


def decode_any(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every message of every topic as a JSON value, keeping the text when it is not JSON."""
    envelopes = D.distinct_messages(_all_topics(spark, source_dir), MESSAGE_KEY)
    return D.decode_any(envelopes)


def with_event_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded login time text with its parsed UTC instant."""
    logins = D.with_event_time(_logins(spark, source_dir))
    return D.distinct_messages(logins.select(*PO, "timestamp", "event_time"))


# Detections ---------------------------------------------------------------


def failed_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logins reporting a failure, with their parsed time."""
    return D.distinct_messages(R.failed_logins(_logins(spark, source_dir)))


def rdp_logons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful remote-desktop logons."""
    return D.distinct_messages(R.rdp_logons(_logins(spark, source_dir)))


def privilege_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every privilege message projected to host and time."""
    return D.distinct_messages(R.privilege_events(_privileges(spark, source_dir)))


def _geo_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    alerts = R.geo_violations(_logins(spark, source_dir), keep=PO)
    return D.distinct_messages(alerts).drop(*PO)


def geo_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country alerts for logins from outside the allow-list."""
    return _geo_alerts(spark, source_dir)


def classify_processes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every process start tagged with severity and technique by the parent rules."""
    tagged = R.classify_processes(_processes(spark, source_dir), keep=PO)
    return D.distinct_messages(tagged).drop(*PO)


def _process_alerts(spark: SparkSession, source_dir: str, match_child: bool) -> DataFrame:
    alerts = R.process_alerts(_processes(spark, source_dir), match_child=match_child, keep=PO)
    return D.distinct_messages(alerts).drop(*PO)


def process_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Process starts matching a parent rule."""
    return _process_alerts(spark, source_dir, match_child=False)


def process_alerts_child(spark: SparkSession, source_dir: str) -> DataFrame:
    """Process starts matching a rule on both parent and child."""
    return _process_alerts(spark, source_dir, match_child=True)


def _rdp(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.distinct_messages(R.rdp_logons(_logins(spark, source_dir)).select(*PO, "ComputerName", "rdp_time"))


def correlate_rdp_privilege(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remote-desktop logons paired with privilege events on the same host within ten minutes."""
    priv = D.distinct_messages(R.privilege_events(_privileges(spark, source_dir)))
    return R.correlate_logon_events(_rdp(spark, source_dir), priv)


def correlate_rdp_privilege_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remote-desktop logons paired with privilege events within ten minutes on the same
    machine however its name is spelled: hosts compare by ``host_key`` (no domain suffix,
    no hyphens, upper case), which becomes ``ComputerName`` in the output."""
    rdp = _rdp(spark, source_dir).withColumn("ComputerName", R.host_key("ComputerName"))
    priv = D.distinct_messages(R.privilege_events(_privileges(spark, source_dir)))
    return R.correlate_logon_events(rdp, priv.withColumn("ComputerName", R.host_key("ComputerName")))


def correlate_rdp_process(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remote-desktop logons paired with any process start on the same host within ten minutes."""
    procs = D.distinct_messages(R.privilege_events(_processes(spark, source_dir)))
    return R.correlate_logon_events(_rdp(spark, source_dir), procs)


def _failures(spark: SparkSession, source_dir: str) -> DataFrame:
    failed = R.failed_logins(_logins(spark, source_dir)).select(*PO, "src_ip", "event_time")
    return D.distinct_messages(failed.filter(F.col("event_time").isNotNull()))


def failed_login_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed logins per address in sliding two-minute windows advancing by thirty seconds."""
    return R.failed_login_windows(_failures(spark, source_dir))


def failed_login_tumbling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed logins per address in fixed two-minute windows."""
    return R.failed_login_windows(_failures(spark, source_dir), "2 minutes", None)


def brute_force_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Addresses with at least five failed logins in a sliding two-minute window."""
    return R.brute_force_alerts(failed_login_windows(spark, source_dir))


def _decoded_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    """The login topic decoded and merged once, for jobs that read it several times."""
    return written(D.distinct_messages(_logins(spark, source_dir)), "decoded_logins")


def _single_alerts(spark: SparkSession, source_dir: str, logins: DataFrame) -> dict[str, DataFrame]:
    """The alert kinds that need no second topic, over the whole history, keyed by their alert topic."""
    failed = R.failed_logins(logins).select("src_ip", "event_time").filter(F.col("event_time").isNotNull())
    return {
        GEO_ALERT_TOPIC: R.geo_violations(logins),
        BRUTE_FORCE_ALERT_TOPIC: R.brute_force_alerts(R.failed_login_windows(failed)),
        PROCESS_ALERT_TOPIC: process_alerts(spark, source_dir),
    }


def encode_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """All four alert kinds as JSON messages addressed to their alert topics."""
    logins = _decoded_logins(spark, source_dir)
    rdp = R.rdp_logons(logins).select("ComputerName", "rdp_time")
    priv = D.distinct_messages(R.privilege_events(_privileges(spark, source_dir)))
    alerts = _single_alerts(spark, source_dir, logins)
    return E.encode_alerts({**alerts, CORRELATION_ALERT_TOPIC: R.correlate_logon_events(rdp, priv)})


def route_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Login, process and privilege events re-encoded as canonical JSON for their topics."""
    envelopes = {t: _topic(spark, source_dir, t) for t in (LOGIN_TOPIC, PROCESS_TOPIC, PRIVILEGE_TOPIC)}
    routed = E.route_events(envelopes, keep=PO)
    return D.distinct_messages(routed, ("topic", *PO)).select("topic", "value")


# Monitor ------------------------------------------------------------------


def flag_suspicious(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suspicion flag of every monitored message."""
    return M.message_flags(_monitored(spark, source_dir))


def with_topic_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages of catalogued topics with their display label and position."""
    records = M.with_topic_catalog(read_topics(spark, source_dir).select(*MESSAGE_KEY))
    return records.distinct()


def latest_per_topic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each monitored topic's 100 most recently arrived messages."""
    return M.latest_per_topic(_monitored(spark, source_dir))


def topic_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The login topic's recent messages, newest first, with text and suspicion flag."""
    recent = M.latest_per_topic(_topic(spark, source_dir, LOGIN_TOPIC))
    return M.topic_feed(recent, LOGIN_TOPIC)


def _recent_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    recent = M.flag_suspicious(M.latest_per_topic(_monitored(spark, source_dir)))
    return M.topic_summary(recent)


def topic_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per catalog topic: recent messages, suspicious ones and whether it is clean."""
    return _recent_summary(spark, source_dir)


def overall_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grand totals over the recent messages of all catalog topics."""
    return M.overall_summary(_recent_summary(spark, source_dir))


def suspicion_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suspicious share of the software-install topic's recent messages."""
    recent = M.flag_suspicious(M.latest_per_topic(_topic(spark, source_dir, INSTALL_TOPIC)))
    return M.suspicion_rate(recent, INSTALL_TOPIC)


def _all_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.topic_summary(M.message_flags(_monitored(spark, source_dir)))


def topic_summary_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per catalog topic: all messages, suspicious ones and whether it is clean."""
    return _all_summary(spark, source_dir)


def suspicion_rate_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suspicious share of every catalog topic over its whole history."""
    return M.suspicion_rates(_all_summary(spark, source_dir))


def overall_summary_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grand totals over all messages of all catalog topics."""
    return M.overall_summary(_all_summary(spark, source_dir))


# Reports ------------------------------------------------------------------


def top_attacking_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 source addresses with the most failed logins, with their brute-force
    windows, distinct target hosts and countries, and first and last failure."""
    failed = R.failed_logins(_logins(spark, source_dir)).select(*PO, "src_ip", "ComputerName", "geo", "event_time")
    top = REP.of_top_sources(written(D.distinct_messages(failed), "failed_logins"), 20)
    windows = R.brute_force_alerts(R.failed_login_windows(top.filter(F.col("event_time").isNotNull())))
    return REP.ranked_sources(REP.source_activity(top, windows))


def arrival_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per topic, how many messages arrive on time, late, very late or early, and the longest delay."""
    parsed = with_body_json(_all_topics(spark, source_dir))
    events = parsed.select(
        *MESSAGE_KEY, "ingest_ts", parse_event_time(member_string("timestamp")).alias("event_time")
    ).distinct()
    return REP.arrival_lateness(events)


def alerts_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts per alert topic and UTC day, each alert dated by the event it describes:
    the login for country alerts, the window start for brute force, the process start
    for process alerts and the logon for correlations."""
    logins = _decoded_logins(spark, source_dir)
    times = {
        GEO_ALERT_TOPIC: parse_event_time("timestamp"),
        BRUTE_FORCE_ALERT_TOPIC: F.col("start_time"),
        PROCESS_ALERT_TOPIC: parse_event_time("timestamp"),
    }
    dated = [
        df.select(F.lit(topic).alias("alert_topic"), times[topic].alias("alert_time"), F.lit(1).cast("long").alias("n"))
        for topic, df in _single_alerts(spark, source_dir, logins).items()
    ]
    privileges = _following(_privileges(spark, source_dir), "n")
    pairs = I.count_following(R.rdp_logons(logins), privileges, ["rdp_time"], ["n"]).where("n > 0")
    dated.append(pairs.select(F.lit(CORRELATION_ALERT_TOPIC).alias("alert_topic"), F.col("rdp_time").alias("alert_time"), "n"))
    return REP.alerts_per_day(reduce(DataFrame.unionByName, dated))


def host_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per machine (host names compared without domain, hyphens or case): remote-desktop
    logons with the first and last, privilege events, process starts and logon-privilege
    correlations."""
    host = R.host_key("ComputerName")
    rdp = written(_rdp(spark, source_dir).select(host.alias("host"), host.alias("ComputerName"), "rdp_time"), "rdp_logons")
    privs = written(_following(_privileges(spark, source_dir), "n").withColumn("ComputerName", host), "privilege_events")
    procs = D.distinct_messages(_processes(spark, source_dir).select(*PO, "ComputerName"))
    correlations = I.count_following(rdp, privs, ["host"], ["n"])
    return REP.host_activity(
        rdp, privs.select(F.col("ComputerName").alias("host")), procs.select(host.alias("host")), correlations
    )


# Investigations -----------------------------------------------------------


def _following(events: DataFrame, kind: str, host: str = "ComputerName") -> DataFrame:
    """Decoded events, once each, as ``ComputerName, event_time, kind`` for counting them after logons."""
    timed = D.with_event_time(events).select(*PO, F.col(host).alias("ComputerName"), "event_time")
    return D.distinct_messages(timed).select("ComputerName", "event_time", F.lit(kind).alias("kind"))


def _foreign_logons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remote-desktop logons from a country that is not on the allow-list."""
    logins = _logins(spark, source_dir).filter(F.col("geo").isNotNull() & ~F.col("geo").isin(ALLOWED_COUNTRIES))
    return D.distinct_messages(R.rdp_logons(logins, keep=(*PO, "geo")))


def brute_force_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlapping brute-force alerts merged into one incident per attack, with its size,
    the hosts tried and the first successful login from the address."""
    logins = D.with_event_time(_logins(spark, source_dir)).select(*PO, "src_ip", "ComputerName", "success", "event_time")
    return I.brute_force_incidents(written(D.distinct_messages(logins), "login_times"))


def intrusion_triage(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each remote-desktop logon from a country not allowed, the privilege events, suspicious
    process starts, new accounts and installed services on that host in the next ten minutes."""
    accounts = D.decode_events(_topic(spark, source_dir, USER_CREATE_TOPIC), ACCOUNT_SCHEMA, PO)
    services = D.decode_events(_topic(spark, source_dir, INSTALL_TOPIC), SERVICE_SCHEMA, PO)
    kinds = {
        "privilege_count": _following(_privileges(spark, source_dir), "privilege_count"),
        "process_count": _following(R.process_alerts(_processes(spark, source_dir), keep=PO), "process_count"),
        "account_count": _following(accounts, "account_count"),
        "service_count": _following(services, "service_count", "AccountName"),
    }
    logons = _foreign_logons(spark, source_dir)
    columns = [*PO, "src_ip", "geo", "ComputerName", "rdp_time"]
    return I.count_following(logons, reduce(DataFrame.unionByName, kinds.values()), columns, list(kinds))


def lateral_movement_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every host that an intruder could have reached, and when, by remote executions that
    lead on from remote-desktop logons out of countries not allowed."""
    entries = _foreign_logons(spark, source_dir).select(F.col("ComputerName").alias("host"), F.col("rdp_time").alias("at"))
    return I.reachable_hosts(entries, I.remote_executions(D.with_event_time(_processes(spark, source_dir))))
