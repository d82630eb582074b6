"""Streaming sinks for alerts: Parquet folders or Kafka topics.

Every query gets its own checkpoint, so each resumes on its own after a stop.
The Parquet sink commits each micro-batch through its metadata log, so a
batch replayed after a failure is never written twice. Kafka delivers at
least once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigilo.config import ALERT_JSON_OPTIONS


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def write_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    query_name: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Append a stream to a Parquet folder with its own checkpoint."""
    writer = df.writeStream.format("parquet").outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, processing_time).start(path)


def kafka_sink_options(bootstrap_servers: str, topic: str, checkpoint: str) -> dict[str, str]:
    """Options for Spark's Kafka sink writing ``value`` rows to ``topic``."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, "checkpointLocation": checkpoint}


def write_kafka(
    df: DataFrame,
    bootstrap_servers: str,
    topic: str,
    checkpoint: str,
    query_name: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append a stream of ``value`` strings to a Kafka topic. Needs the Kafka connector."""
    writer = df.select("value").writeStream.format("kafka").outputMode("append")
    writer = writer.options(**kafka_sink_options(bootstrap_servers, topic, checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, processing_time).start()


def write_alerts(
    alerts: DataFrame,
    topic: str,
    checkpoint: str,
    sink_root: str | None = None,
    bootstrap_servers: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Encode a stream of alerts as JSON and append it to its alert topic.

    With ``bootstrap_servers`` the topic is a Kafka topic; otherwise it is the
    folder ``sink_root/topic``. Each call is one query with its own checkpoint.
    """
    encoded = alerts.select(F.to_json(F.struct(*alerts.columns), ALERT_JSON_OPTIONS).alias("value"))
    if bootstrap_servers:
        return write_kafka(encoded, bootstrap_servers, topic, checkpoint, None, available_now, processing_time)
    if not sink_root:
        raise ValueError("give sink_root for a file sink or bootstrap_servers for Kafka")
    encoded = encoded.select(F.lit(topic).alias("alert_topic"), "value")
    return write_stream(encoded, f"{sink_root}/{topic}", checkpoint, None, available_now, processing_time)
