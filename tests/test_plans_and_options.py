"""Plan shapes of the batch jobs, the dashboard, and connector options."""

from __future__ import annotations

import inspect
from collections import Counter

import brute_force as BF
import json

import pytest
from conftest import data_root, plain_rows
from pyspark.sql import functions as F

from vigilo.plans import batch as B
from vigilo.plans import streams as P
from vigilo.sinks.streams import kafka_sink_options
from vigilo.sources.topics import kafka_source_options

WRITING_JOBS = {"land_topics", "validate_records", "encode_alerts"}
BATCH_JOBS = sorted(
    name
    for name, fn in inspect.getmembers(B, inspect.isfunction)
    if fn.__module__ == B.__name__ and not name.startswith("_") and name not in WRITING_JOBS
)
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_plans_stay_in_the_jvm_without_cross_joins(spark, job):
    folder = f"{data_root()}/sf0.001"
    plan = getattr(B, job)(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]


def test_scans_read_only_needed_columns(spark):
    plan = B.failed_login_windows(spark, f"{data_root()}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "ingest_ts:timestamp" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_dashboard_summarises_raw_topics_and_alerts(spark):
    folder = f"{data_root()}/odd"
    rows = plain_rows(P.dashboard_with_live_alerts(spark, folder))
    topics = Counter(r[0] for r in rows)
    assert set(topics) == {t for t, _ in BF.CATALOG}
    summary = {r[0]: r[3:7] for r in rows}
    for topic in ("proc_login", "geo_login", "proc_exec"):
        total, suspicious, clean, rate = summary[topic]
        assert total == suspicious and total == min(100, topics[topic]) and rate == (100 if total else None)
    raw = BF.latest(BF.monitored_messages(folder))
    for topic in BF.MONITORED:
        recent = [r for r in raw if r["topic"] == topic]
        assert summary[topic][0] == len(recent)
        assert summary[topic][1] == sum(BF.suspicious(topic, r["value"]) for r in recent)
    feed = sorted((r[7], r[8]) for r in rows if r[0] == "login_logs")
    newest = max((r for r in raw if r["topic"] == "login_logs"), key=lambda r: (r["ingest_ts"], r["partition"], r["offset"]))
    assert feed[0] == (1, newest["value"].decode("utf-8", errors="replace") if newest["value"] is not None else None)


def test_kafka_options():
    src = kafka_source_options("broker:9092", ["login_logs", "privileges_logs"])
    assert src == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "login_logs,privileges_logs",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    sink = kafka_sink_options("broker:9092", "geo_login", "/checkpoints/geo")
    assert sink == {"kafka.bootstrap.servers": "broker:9092", "topic": "geo_login", "checkpointLocation": "/checkpoints/geo"}


def test_envelope_schema_mismatch_fails(spark, scratch_dir):
    from vigilo.sources.topics import EnvelopeSchemaError, read_topic

    spark.range(3).select(F.col("id").alias("offset"), F.lit("x").alias("topic")).write.parquet(scratch_dir + "/bad")
    with pytest.raises(EnvelopeSchemaError):
        read_topic(spark, scratch_dir + "/bad")


def test_one_mismatched_file_among_good_ones_fails(spark, scratch_dir):
    from vigilo.sources.topics import EnvelopeSchemaError, read_topic

    good = spark.read.parquet(f"{data_root()}/sf0.001/login_logs.parquet")
    odd = {
        "missing": good.drop("ingest_ts", "value"),
        "extra": good.withColumn("note", F.lit("x")),
        "type": good.withColumn("partition", F.col("partition").cast("long")),
    }
    for name, files in odd.items():
        folder = f"{scratch_dir}/{name}"
        good.limit(5).coalesce(1).write.parquet(folder)
        assert read_topic(spark, folder).count() == 5
        files.limit(5).coalesce(1).write.mode("append").parquet(folder)
        with pytest.raises(EnvelopeSchemaError):
            read_topic(spark, folder)


def test_each_file_is_checked_once(spark, scratch_dir, monkeypatch):
    from vigilo.sources import topics

    read = []
    shape = topics._shape
    monkeypatch.setattr(topics, "_shape", lambda schema: read.append(schema) or shape(schema))
    good = spark.read.parquet(f"{data_root()}/sf0.001/login_logs.parquet").limit(5).coalesce(1)
    folder = scratch_dir + "/login_logs"
    counts = []
    for again in (True, False, True):
        if again:
            good.write.mode("append").parquet(folder)
        read.clear()
        topics.read_topic(spark, folder)
        counts.append(sum(schema is not topics.ENVELOPE_SCHEMA for schema in read))
        topics._checked_here.clear()  # as in a new process, which has only the record in the shared folder
    assert counts == [1, 0, 1]


def test_topics_without_rows_have_a_quality_row(spark):
    from vigilo.config import ENVELOPE_SCHEMA
    from vigilo.operators.quality import decode_quality

    rows = decode_quality(spark.createDataFrame([], ENVELOPE_SCHEMA), ["login_logs", "privileges_logs"]).collect()
    assert sorted(map(tuple, rows)) == [("login_logs", 0, 0, 0, 0), ("privileges_logs", 0, 0, 0, 0)]


def test_unknown_topics_are_an_error(spark):
    from vigilo.operators import monitor

    recent = monitor.flag_suspicious(spark.read.parquet(f"{data_root()}/sf0.001/login_logs.parquet"))
    for job in (monitor.topic_feed, monitor.suspicion_rate):
        with pytest.raises(ValueError, match="unknown topic"):
            job(recent, "no_such_topic")


def test_routed_events_keep_the_text_of_their_fields(spark):
    from vigilo.config import PRIVILEGE_TOPIC
    from vigilo.operators.encode import route_events

    body = '{"EventCode":4624.0,"AccountName":{"b":1,"a":2},"Privilege":' + "9" * 50 + ',"timestamp":"2025-06-03T10:00:00Z\\n"}'
    envelope = spark.createDataFrame([(bytearray(body.encode()),)], "value binary")
    routed = json.loads(route_events({PRIVILEGE_TOPIC: envelope}).first()["value"])
    assert routed == {"EventCode": "4624.0", "AccountName": '{"b":1,"a":2}', "Privilege": "9" * 50, "timestamp": "2025-06-03T10:00:00Z\n"}


def test_event_times_end_where_the_text_ends(spark):
    from vigilo.functions.time import parse_event_time

    rows = spark.createDataFrame([("2025-06-03T10:00:00Z",), ("2025-06-03T10:00:00Z\n",), ("2025-06-03T10:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_event_time("t")).collect()] == [False, True, True]


def test_correlation_is_exact_on_the_sort_merge_path_with_skew_splitting(spark):
    folder = f"{data_root()}/odd"
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = B.correlate_rdp_privilege(spark, folder)
        rows = plain_rows(df)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin" in plan
    assert Counter(rows) == Counter(BF.correlate(folder))


def test_a_hot_bucket_is_split_and_still_exact(spark):
    """One host with thousands of logons in one bucket: the join splits it and loses no pair."""
    import datetime

    from vigilo.operators.detections import correlate_logon_events

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        start = F.lit(datetime.datetime(2025, 6, 3, 10, 0, 0, tzinfo=datetime.timezone.utc)).cast("timestamp")
        n_hot, n_cold = 2500, 2000
        # Made-up hosts: logons every 0.1 s on one host, and one logon a minute spread over 200 others.
        hot = spark.range(n_hot).select(
            F.lit("HOT").alias("ComputerName"), (start + F.make_dt_interval(secs=F.col("id") / 10)).alias("rdp_time")
        )
        cold = spark.range(n_cold).select(
            F.concat(F.lit("H"), (F.col("id") % 200).cast("string")).alias("ComputerName"),
            (start + F.make_dt_interval(secs=F.col("id") * 60)).alias("rdp_time"),
        )
        logons = hot.unionByName(cold).repartition(8)
        events = logons.select("ComputerName", (F.col("rdp_time") + F.make_dt_interval(secs=F.lit(5))).alias("priv_time"))
        pairs = correlate_logon_events(logons, events.repartition(8))
        count = pairs._jdf.queryExecution().executedPlan().execute().count()
        plan = pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    # Hot logon i pairs with every hot event j where event j (at j/10 + 5 s) is not before logon i.
    hot_pairs = sum(n_hot - max(0, i - 50) for i in range(n_hot))
    assert count == hot_pairs + n_cold
    assert "SortMergeJoin(skew=true)" in plan
