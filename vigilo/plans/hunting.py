"""Threat-hunting jobs over a folder of landed topic tables.

Like the jobs in ``vigilo.plans.batch``, each takes a session and the folder
with one Parquet table per topic, and returns its result as a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilo.config import ALLOWED_COUNTRIES, INSTALL_TOPIC, LOGIN_SCHEMA, LOGIN_TOPIC, PRIVILEGE_TOPIC, PROCESS_TOPIC, USER_CREATE_TOPIC
from vigilo.operators import decode as D
from vigilo.operators import detections as R
from vigilo.operators import hunting as H
from vigilo.plans.workspace import written
from vigilo.sources.topics import read_topic, topic_path

PO = ("partition", "offset")
ACCOUNT_LOGIN_SCHEMA = T.StructType([*LOGIN_SCHEMA.fields, T.StructField("TargetUserName", T.StringType())])


def _host_events(spark: SparkSession, source_dir: str, topic: str, host: str = "ComputerName") -> DataFrame:
    """``host, at`` of every message of a topic."""
    schema = T.StructType([T.StructField(name, T.StringType()) for name in (host, "timestamp")])
    events = D.with_event_time(D.decode_events(read_topic(spark, topic_path(source_dir, topic)), schema, PO))
    return events.select(F.col(host).alias("host"), F.col("event_time").alias("at"))


def _logins(spark: SparkSession, source_dir: str) -> DataFrame:
    decoded = D.decode_events(read_topic(spark, topic_path(source_dir, LOGIN_TOPIC)), ACCOUNT_LOGIN_SCHEMA, PO)
    return D.with_event_time(decoded)


def attack_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remote-desktop logons from countries not allowed, followed in order through privileges,
    a new account and an installed service on the same host within a day."""
    foreign = _logins(spark, source_dir).where(F.col("geo").isNotNull() & ~F.col("geo").isin(ALLOWED_COUNTRIES))
    logons = D.distinct_messages(R.rdp_logons(foreign, keep=(*PO, "geo")))
    return H.attack_chains(
        logons.select(*PO, "src_ip", "geo", F.col("ComputerName").alias("host"), "rdp_time"),
        _host_events(spark, source_dir, PRIVILEGE_TOPIC),
        _host_events(spark, source_dir, USER_CREATE_TOPIC),
        _host_events(spark, source_dir, INSTALL_TOPIC, "AccountName"),
    )


def impossible_travel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful logins of one account from two countries within an hour, one right after the other."""
    account, country = (F.lower(F.trim(F.col(c))) for c in ("TargetUserName", "geo"))
    logins = _logins(spark, source_dir).where("success AND event_time IS NOT NULL").select(
        account.alias("account"), country.alias("country"), *PO, "src_ip", "geo", "event_time"
    )
    return H.impossible_travel(D.distinct_messages(logins.where("account <> '' AND country <> ''")))


def alert_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The alerts of all four detections gathered into cases, one per host and stretch of trouble."""
    columns = [*PO, "src_ip", "geo", "ComputerName", "EventCode", "LogonType", "success", "timestamp", "event_time"]
    logins = written(D.distinct_messages(_logins(spark, source_dir).select(*columns)), "login_times")
    failed = logins.where("success = false AND event_time IS NOT NULL").select("src_ip", "ComputerName", "event_time")
    processes = D.decode_processes(read_topic(spark, topic_path(source_dir, PROCESS_TOPIC)), PO)
    starts = D.distinct_messages(D.with_event_time(R.process_alerts(processes, keep=PO)).select(*PO, "ComputerName", "event_time", "severity"))
    privileges = D.decode_privileges(read_topic(spark, topic_path(source_dir, PRIVILEGE_TOPIC)), PO)
    pairs = H.correlation_signals(R.rdp_logons(logins), D.distinct_messages(R.privilege_events(privileges)))

    def signals(rows: DataFrame, kind: str, critical: Column, host: str = "ComputerName", at: str = "event_time", n: str = "1") -> DataFrame:
        return rows.select(F.col(host).alias("host"), F.col(at).alias("at"), F.lit(kind).alias("kind"), F.expr(n).cast("long").alias("n"), critical.alias("critical"))

    kinds = {
        "country": signals(R.geo_violations(logins, keep=("ComputerName", "event_time")), "country", F.lit(False)),
        "bruteforce": signals(H.failures_in_attacks(failed), "bruteforce", F.lit(True)),
        "process": signals(starts, "process", F.col("severity") == "critical"),
        "correlation": signals(pairs, "correlation", F.lit(False), "host", "at", "n"),
    }
    return H.alert_cases(reduce(DataFrame.unionByName, kinds.values()), list(kinds))


def command_templates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The command lines of each program as templates with their variable words masked."""
    processes = D.decode_processes(read_topic(spark, topic_path(source_dir, PROCESS_TOPIC)), PO).where("NewProcessName IS NOT NULL")
    program = F.lower(F.substring_index("NewProcessName", "\\", -1))
    starts = D.with_event_time(processes).select(
        *PO, program.alias("program"), F.col("ProcessCommandLine").alias("command"), F.col("ComputerName").alias("host"), "event_time"
    )
    return H.command_templates(D.distinct_messages(starts))


def login_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every login of a named account with how unusual its host, address, country and hour are for the account."""
    logins = _logins(spark, source_dir).select(
        *PO, F.lower(F.trim("TargetUserName")).alias("account"), F.col("ComputerName").alias("host"), F.col("src_ip").alias("address"),
        F.lower(F.trim("geo")).alias("country"), F.hour("event_time").alias("hour"), "event_time", "success",
    )
    return H.login_anomalies(D.distinct_messages(logins.where("account <> ''")), ["host", "address", "country", "hour"])
