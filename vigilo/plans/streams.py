"""Streaming jobs over a folder of landed topic tables.

Each job streams the topic tables from start to end (``availableNow``) into
Parquet sinks with their own checkpoints under the session's shared
checkpoint folder, waits for the queries to finish, and returns what the
sinks hold as a batch DataFrame. Stateful queries run on the RocksDB state
store unless the session names another one. Pointing the same queries at a landing
folder or Kafka with a processing-time trigger runs them continuously.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilo.config import (
    ALERT_TOPICS,
    BRUTE_FORCE_ALERT_TOPIC,
    CORRELATION_ALERT_TOPIC,
    GEO_ALERT_TOPIC,
    INSTALL_TOPIC,
    LOGIN_TOPIC,
    MONITORED_TOPICS,
    PRIVILEGE_TOPIC,
    PROCESS_ALERT_TOPIC,
    PROCESS_TOPIC,
    REGISTRY_TOPIC,
    USER_CREATE_TOPIC,
)
from vigilo.functions.json import lossy_text
from vigilo.operators import monitor as M
from vigilo.plans.workspace import run_dir
from vigilo.sinks.streams import write_stream
from vigilo.sources.topics import read_topic_stream, read_topics, read_topics_stream, topic_path
from vigilo.streaming import detections as S
from vigilo.streaming import hunting
from vigilo.streaming import service
from vigilo.streaming.monitor import read_snapshot, start_live_monitor
from vigilo.streaming.settings import default_state_store


def _stream(spark: SparkSession, source_dir: str, topic: str) -> DataFrame:
    return read_topic_stream(spark, topic_path(source_dir, topic))


def _run_to_sink(spark: SparkSession, job: str, alerts: DataFrame) -> DataFrame:
    root = run_dir(spark, job)
    with default_state_store(spark):
        query = write_stream(alerts, root + "/sink", root + "/checkpoint", available_now=True)
    S.await_all([query])
    return spark.read.schema(alerts.schema).parquet(root + "/sink")


def stream_geo_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country alerts streamed from the login topic into a sink."""
    alerts = S.geo_alert_stream(_stream(spark, source_dir, LOGIN_TOPIC))
    return _run_to_sink(spark, "stream_geo_violations", alerts)


def stream_process_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parent-rule process alerts streamed from the process topic into a sink."""
    alerts = S.process_alert_stream(_stream(spark, source_dir, PROCESS_TOPIC))
    return _run_to_sink(spark, "stream_process_alerts", alerts)


def stream_brute_force(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brute-force windows emitted once the five-minute watermark passes their end."""
    alerts = S.brute_force_stream(_stream(spark, source_dir, LOGIN_TOPIC))
    return _run_to_sink(spark, "stream_brute_force", alerts)


def stream_rdp_privilege(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logon-privilege pairs from a join of two watermarked streams."""
    alerts = S.rdp_privilege_stream(
        _stream(spark, source_dir, LOGIN_TOPIC), _stream(spark, source_dir, PRIVILEGE_TOPIC)
    )
    return _run_to_sink(spark, "stream_rdp_privilege", alerts)


def stream_rdp_process(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logon-process pairs from a join of two streams without watermarks."""
    alerts = S.rdp_process_stream(_stream(spark, source_dir, LOGIN_TOPIC), _stream(spark, source_dir, PROCESS_TOPIC))
    return _run_to_sink(spark, "stream_rdp_process", alerts)


def attack_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attack tools on command lines, new local administrators, SYSTEM services and autostart keys, streamed into a sink."""
    records = read_topics_stream(spark, source_dir, [PROCESS_TOPIC, USER_CREATE_TOPIC, INSTALL_TOPIC, REGISTRY_TOPIC])
    return _run_to_sink(spark, "attack_indicators", hunting.attack_indicators(records))


def stream_slow_brute_force(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sources that guess passwords slowly over a day, each reported once into a sink."""
    alerts = hunting.slow_brute_force(_stream(spark, source_dir, LOGIN_TOPIC))
    return _run_to_sink(spark, "stream_slow_brute_force", alerts)


def _published(spark: SparkSession, root: str) -> DataFrame:
    topics = [GEO_ALERT_TOPIC, BRUTE_FORCE_ALERT_TOPIC, PROCESS_ALERT_TOPIC, CORRELATION_ALERT_TOPIC]
    frames = [spark.read.schema(service.ALERT_SCHEMA).parquet(f"{root}/topics/{t}") for t in topics]
    return reduce(DataFrame.unionByName, frames)


def _run_detection_job(spark: SparkSession, source_dir: str, job: str, as_written: bool) -> DataFrame:
    root = run_dir(spark, job)
    correlated = PROCESS_TOPIC if as_written else PRIVILEGE_TOPIC
    streams = S.detection_streams(
        _stream(spark, source_dir, LOGIN_TOPIC),
        _stream(spark, source_dir, PROCESS_TOPIC),
        _stream(spark, source_dir, correlated),
        as_written=as_written,
    )
    with default_state_store(spark):
        queries = S.start_detections(streams, root + "/topics", root + "/checkpoints", available_now=True)
    S.await_all(queries)
    return _published(spark, root)


def run_detections(spark: SparkSession, source_dir: str) -> DataFrame:
    """The detection job: four alert streams into four alert-topic sinks."""
    return _run_detection_job(spark, source_dir, "run_detections", as_written=False)


def run_detections_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """The detection job with the correlation reading process starts and keeping unbounded state."""
    return _run_detection_job(spark, source_dir, "run_detections_as_written", as_written=True)


def live_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest 100 records per monitored topic, kept by a stream over the four topics."""
    root = run_dir(spark, "live_monitor")
    records = read_topics_stream(spark, source_dir, MONITORED_TOPICS)
    query = start_live_monitor(records, root + "/tables", root + "/checkpoint", available_now=True)
    S.await_all([query])
    snapshot = read_snapshot(spark, root + "/tables")
    if snapshot is None:
        return spark.createDataFrame([], records.schema)
    return snapshot


def _alert_envelopes(alerts: DataFrame) -> DataFrame:
    """Published alerts as bus envelopes, numbered the same whatever files hold them.

    The offset is a hash of the alert, and equal alerts get a partition each,
    so they stay separate records.
    """
    counted = alerts.groupBy("alert_topic", "value").agg(F.count("*").cast("int").alias("n"))
    copies = counted.select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("partition"))
    return copies.select(
        F.col("alert_topic").alias("topic"),
        "partition",
        F.xxhash64("value").alias("offset"),
        service.alert_arrival(F.col("value")).alias("ingest_ts"),
        F.encode("value", "UTF-8").alias("value"),
    )


def run_detections_from_landed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The detection job over a landed message table, where each message counts once however late it comes again."""
    root = run_dir(spark, "run_detections_from_landed")
    records = read_topics_stream(spark, source_dir, [LOGIN_TOPIC, PROCESS_TOPIC, PRIVILEGE_TOPIC])
    service.run(records, root, monitor=False)
    return _published(spark, root)


def live_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detections and monitor together: counts of all catalog topics, published alerts included."""
    root = run_dir(spark, "live_dashboard")
    service.run(read_topics_stream(spark, source_dir, [*MONITORED_TOPICS, PRIVILEGE_TOPIC]), root)
    return service.dashboard(spark, root)


def dashboard_with_live_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole monitor: raw topics plus the detection job's published alerts.

    Runs the detection job into its alert topics, reads them back beside the
    monitored raw topics, and returns one row per catalog topic and recent
    record: the topic's summary (``topic_name, topic_order, total,
    suspicious, is_clean, rate_pct``) and its feed (``position, raw,
    is_suspicious``, position 1 for the latest arrival). A topic with no
    records has one row with a null position.
    """
    published = run_detections(spark, source_dir).filter(F.col("alert_topic").isin(ALERT_TOPICS))
    raw = read_topics(spark, source_dir, MONITORED_TOPICS)
    records = raw.unionByName(_alert_envelopes(published))
    recent = M.flag_suspicious(M.latest_per_topic(records))
    summary = M.topic_summary(recent)
    rates = summary.withColumn("rate_pct", M.rate_pct(F.col("suspicious"), F.col("total")))
    latest_first = Window.partitionBy("topic").orderBy(*[F.col(c).desc() for c in M.ARRIVAL_ORDER])
    feed = recent.select(
        "topic",
        F.row_number().over(latest_first).cast("int").alias("position"),
        lossy_text("value").alias("raw"),
        "is_suspicious",
    )
    return rates.join(feed, "topic", "left").orderBy("topic_order", "position")
