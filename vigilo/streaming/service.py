"""The whole system as streams: landing, detections and the monitor.

Every message is landed once into a message table, however often the bus
delivers it. The detections read that table and publish their alerts into one
folder per alert topic. The monitor follows the table and those folders, so it
sees all topics of the catalog.

Everything lies under one ``root`` folder, which must be shared by the
cluster: ``messages``, ``topics`` (published alerts), ``monitor`` and
``checkpoints``. Starting again with the same ``root`` resumes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigilo.config import ALERT_TOPICS, ENVELOPE_SCHEMA, LOGIN_TOPIC, MONITORED_TOPICS, PRIVILEGE_TOPIC, PROCESS_TOPIC
from vigilo.functions.time import parse_event_time
from vigilo.operators.monitor import catalog_frame, check_topic, flag_suspicious, topic_counts
from vigilo.sinks.tables import stream_message_table, upsert_messages
from vigilo.streaming.detections import await_all, detection_streams, start_detections
from vigilo.streaming.monitor import read_snapshot, read_totals, start_live_monitor
from vigilo.streaming.settings import default_state_store

ALERT_SCHEMA = "alert_topic string, value string"


def alert_arrival(value: Column) -> Column:
    """When an alert counts as published: once the time it describes has passed.

    That is the window end for brute force, the privilege time for
    correlations and the event time otherwise. Alerts whose time cannot be
    read sort first.
    """
    times = [parse_event_time(F.get_json_object(value, f"$.{name}")) for name in ("end_time", "priv_time", "timestamp")]
    return F.coalesce(*times, F.timestamp_micros(F.lit(0)))


def _make_folder(spark: SparkSession, path: str, schema: str) -> None:
    """Make a folder that a stream can follow before anything is written there: a partitioned write of no rows."""
    empty = spark.createDataFrame([], schema)
    empty.write.mode("append").partitionBy(empty.columns[0]).parquet(path)


def start_landing(records: DataFrame, root: str, every: str | None = None) -> list[StreamingQuery]:
    """Land a stream of envelopes into the message table under ``root``."""
    upsert_messages(records.sparkSession.createDataFrame([], ENVELOPE_SCHEMA), f"{root}/messages")
    writer = records.writeStream.option("checkpointLocation", f"{root}/checkpoints/landing")
    writer = writer.foreachBatch(lambda batch, _: upsert_messages(batch, f"{root}/messages"))
    return [(writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()]


def start_detecting(spark: SparkSession, root: str, every: str | None = None) -> list[StreamingQuery]:
    """Run the four detections over the message table under ``root``, one query and checkpoint each."""
    logins, processes, privileges = (
        stream_message_table(spark, f"{root}/messages", [topic]) for topic in (LOGIN_TOPIC, PROCESS_TOPIC, PRIVILEGE_TOPIC)
    )
    alerts = detection_streams(logins, processes, privileges, delivered_once=True)
    with default_state_store(spark):
        return start_detections(
            alerts, f"{root}/topics", f"{root}/checkpoints", available_now=every is None, processing_time=every
        )


def published_alerts(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """A stream of one alert topic under ``root`` as envelopes.

    The file and row that hold an alert identify it, so equal alerts stay apart.
    """
    path = f"{root}/topics/{topic}"
    _make_folder(spark, path, ALERT_SCHEMA)
    alerts = spark.readStream.schema(ALERT_SCHEMA).parquet(path)
    return alerts.select(
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("offset"),
        alert_arrival(F.col("value")).alias("ingest_ts"),
        F.encode("value", "UTF-8").alias("value"),
    )


def start_monitoring(
    spark: SparkSession, root: str, every: str | None = None, topics: Sequence[str] = (*MONITORED_TOPICS, *ALERT_TOPICS)
) -> list[StreamingQuery]:
    """Keep counts and the latest records of ``topics`` current. A topic outside the catalog is an error.

    Each alert topic has a query of its own, and the message table has one for all its topics.
    """
    for topic in topics:
        check_topic(topic)
    streams = {topic: published_alerts(spark, root, topic) for topic in topics if topic in ALERT_TOPICS}
    messages = [topic for topic in topics if topic not in ALERT_TOPICS]
    if messages:
        streams["messages"] = stream_message_table(spark, f"{root}/messages", messages)
    return [
        start_live_monitor(
            records, f"{root}/monitor/{name}", f"{root}/checkpoints/monitor/{name}",
            available_now=every is None, processing_time=every, count=True,
        )
        for name, records in streams.items()
    ]


def run(records: DataFrame, root: str, every: str | None = None, monitor: bool = True) -> None:
    """Land ``records`` (a stream of envelopes), detect, publish and monitor under ``root``.

    With ``every``, a trigger interval such as ``"10 seconds"``, all parts run
    side by side until they are stopped, and one that fails stops the others.
    Without it, what is there now is worked off part by part.
    """
    spark = records.sparkSession
    parts: list[Callable[[], list[StreamingQuery]]] = [
        partial(start_landing, records, root, every), partial(start_detecting, spark, root, every)
    ]
    if monitor:
        parts.append(partial(start_monitoring, spark, root, every))
    if every is None:
        for start in parts:
            await_all(start())
        return
    running: list[StreamingQuery] = []
    try:
        for start in parts:
            running += start()
        await_all(running)
    finally:
        for query in running:
            query.stop()


def dashboard(spark: SparkSession, root: str) -> DataFrame:
    """One row per catalog topic: all its records and its latest ones, and how many of each are suspicious."""
    monitors = [f"{root}/monitor/{name}" for name in ("messages", *ALERT_TOPICS)]
    snapshots = [found for path in monitors if (found := read_snapshot(spark, path)) is not None]
    recent = reduce(DataFrame.unionByName, snapshots, spark.createDataFrame([], ENVELOPE_SCHEMA))
    totals = reduce(DataFrame.unionByName, [read_totals(spark, path) for path in monitors])
    latest = topic_counts(flag_suspicious(recent)).select(
        "topic", F.col("total").alias("recent"), F.col("suspicious").alias("recent_suspicious")
    )
    joined = catalog_frame(spark).join(totals, "topic", "left").join(latest, "topic", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("total", "suspicious", "recent", "recent_suspicious")]
    return joined.select("topic", "topic_name", "topic_order", *counts).orderBy("topic_order")
