"""Detections as streaming queries.

The same rules as the batch jobs run on streaming envelopes. Landed copies
of a message are merged:

* the rules that look at one message (country, process) keep the keys of all
  alerts raised so far, so an alert is neither lost nor repeated however late
  or often its message arrives; streams that carry each message once, such as
  a message table, need no such state,
* the brute-force count deduplicates on event time, under the same
  watermark as its windows, so only failed logins move the watermark,
* the logon-privilege join deduplicates each side on its own time and keeps
  join state only within the watermarks plus the ten-minute horizon.

``watermark=None`` on the correlation keeps every row in state forever, as the
job was first wired; use it only for bounded replays. Its rows are packed by host
and time first, so that the state is read once for many pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigilo.config import (
    BRUTE_FORCE_ALERT_TOPIC,
    BRUTE_FORCE_SLIDE,
    BRUTE_FORCE_THRESHOLD,
    BRUTE_FORCE_WINDOW,
    CORRELATION_ALERT_TOPIC,
    CORRELATION_ALERT_TYPE,
    CORRELATION_HORIZON_SECONDS,
    CORRELATION_SEVERITY,
    CORRELATION_TECHNIQUE,
    GEO_ALERT_TOPIC,
    PROCESS_ALERT_TOPIC,
    STREAM_WATERMARK,
)
from vigilo.operators import decode as D
from vigilo.operators import detections as R
from vigilo.sinks.streams import write_alerts

PO = ["partition", "offset"]
# Ways a busy host's events are split in the streaming join; logons are copied to each.
CORRELATION_SALT = 4
# Rows of a task that are packed together, which bounds its memory and the size of a packed row.
PACKED_ROWS = 1 << 19


def _dedup(df: DataFrame, time_col: str, delay: str, delivered_once: bool) -> DataFrame:
    marked = df.withWatermark(time_col, delay)
    return marked if delivered_once else marked.dropDuplicatesWithinWatermark(PO)


def _once(alerts: DataFrame, delivered_once: bool) -> DataFrame:
    return alerts if delivered_once else alerts.dropDuplicates(PO)


def geo_alert_stream(logins: DataFrame, delivered_once: bool = False) -> DataFrame:
    """Country alerts from a stream of login envelopes, without state if each is delivered once."""
    decoded = D.decode_logins(logins, keep=PO)
    alerts = R.geo_violations(decoded, keep=PO)
    return _once(alerts, delivered_once).select(*R.GEO_ALERT_COLUMNS)


def process_alert_stream(
    processes: DataFrame, match_child: bool = False, delivered_once: bool = False
) -> DataFrame:
    """Process-start alerts from a stream of process envelopes, without state if each is delivered once."""
    decoded = D.decode_processes(processes, keep=PO)
    alerts = R.process_alerts(decoded, match_child=match_child, keep=PO)
    return _once(alerts, delivered_once).select(*R.PROCESS_ALERT_COLUMNS)


def brute_force_stream(
    logins: DataFrame,
    watermark: str = STREAM_WATERMARK,
    size: str = BRUTE_FORCE_WINDOW,
    slide: str = BRUTE_FORCE_SLIDE,
    threshold: int = BRUTE_FORCE_THRESHOLD,
    delivered_once: bool = False,
) -> DataFrame:
    """Brute-force alerts, each window emitted once when the watermark passes its end.

    The watermark is the latest failed-login time minus ``watermark``; rows
    older than it are dropped.
    """
    failed = R.failed_logins(D.decode_logins(logins, keep=PO)).select(*PO, "src_ip", "event_time")
    failed = _dedup(failed.filter(F.col("event_time").isNotNull()), "event_time", watermark, delivered_once)
    windows = R.failed_login_windows(failed, size, slide)
    return R.brute_force_alerts(windows, threshold)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(host, bucket, salt, time)`` rows with the times of equal hosts, buckets and salts as one list."""

    def packed(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = pa.Table.from_batches(rows).group_by(["host", "bucket", "salt"]).aggregate([("time", "list")])
        columns = groups.select(["host", "bucket", "salt", "time_list"]).rename_columns(["host", "bucket", "salt", "times"])
        return iter(columns.to_batches(max_chunksize=1000))

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= PACKED_ROWS:
            yield from packed(held)
            held, size = [], 0
    if size:
        yield from packed(held)


def _packed_pairs(logons: DataFrame, events: DataFrame, bucket_us: int, salt: int) -> DataFrame:
    """``ComputerName, rdp_time, priv_time`` of each logon and event on its host up to ``bucket_us`` later, from a join without watermarks.

    The join reads its state once for each pair of rows. Packed rows keep that
    in proportion to the hosts and buckets, however busy these are.
    """
    packed = "host string, bucket long, salt int, times array<long>"
    time = F.unix_micros("rdp_time")
    buckets = F.explode(F.sequence(F.floor(time / bucket_us), F.floor((time + bucket_us) / bucket_us)))
    logons = logons.select(F.col("ComputerName").alias("host"), buckets.alias("bucket"), F.lit(0).alias("salt"), time.alias("time"))
    logons = logons.repartition("host", "bucket").mapInArrow(_pack, packed).select(
        "host", "bucket", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))).alias("salt"), F.col("times").alias("logons")
    )
    time = F.unix_micros("priv_time")
    events = events.select(
        F.col("ComputerName").alias("host"),
        F.floor(time / bucket_us).alias("bucket"),
        F.pmod(F.xxhash64(*PO), F.lit(salt)).cast("int").alias("salt"),
        time.alias("time"),
    )
    events = events.repartition("host", "bucket", "salt").mapInArrow(_pack, packed).withColumnRenamed("times", "events")
    pairs = logons.join(events, ["host", "bucket", "salt"]).select("host", F.explode("logons").alias("logon"), "events")
    pairs = pairs.select("host", "logon", F.explode("events").alias("event"))
    return pairs.where((F.col("event") >= F.col("logon")) & (F.col("event") <= F.col("logon") + bucket_us)).select(
        F.col("host").alias("ComputerName"),
        F.timestamp_micros("logon").alias("rdp_time"),
        F.timestamp_micros("event").alias("priv_time"),
    )


def correlation_stream(
    logons: DataFrame,
    events: DataFrame,
    watermark: str | None = STREAM_WATERMARK,
    horizon_seconds: int = CORRELATION_HORIZON_SECONDS,
    salt: int = CORRELATION_SALT,
    delivered_once: bool = False,
) -> DataFrame:
    """Join a stream of remote-desktop logons with a stream of host events.

    ``logons`` has ``partition, offset, ComputerName, rdp_time``; ``events`` has
    ``partition, offset, ComputerName, priv_time``. A pair is emitted as soon
    as both rows have arrived, in either order.

    The join key is the host, the time bucket (as in the batch join, each
    logon is sent to the buckets its horizon touches) and a salt: each event
    gets one of ``salt`` values from its message key and each logon is sent
    to all of them. A busy host is then spread over ``salt`` state partitions
    for every bucket, and every true pair still meets exactly once.
    """
    alert = [
        F.lit(CORRELATION_ALERT_TYPE).alias("alert_type"),
        F.lit(CORRELATION_SEVERITY).alias("severity"),
        F.lit(CORRELATION_TECHNIQUE).alias("mitre_technique"),
    ]
    bucket_us = int(horizon_seconds * 1_000_000)
    left = logons.filter(F.col("ComputerName").isNotNull() & F.col("rdp_time").isNotNull())
    right = events.filter(F.col("ComputerName").isNotNull() & F.col("priv_time").isNotNull())
    if watermark is not None:
        left = _dedup(left, "rdp_time", watermark, delivered_once)
        right = _dedup(right, "priv_time", watermark, delivered_once)
    else:
        left, right = _once(left, delivered_once), _once(right, delivered_once)
        return _packed_pairs(left, right, bucket_us, max(1, salt)).select("*", *alert)
    rdp_us = F.unix_micros(F.col("rdp_time"))
    left = (
        left.select(
            "ComputerName",
            "rdp_time",
            F.explode(F.sequence(F.floor(rdp_us / bucket_us), F.floor((rdp_us + bucket_us) / bucket_us))).alias(
                "_bucket"
            ),
        )
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(max(1, salt) - 1))))
    )
    right = right.select(
        F.col("ComputerName").alias("_host"),
        F.col("priv_time"),
        F.floor(F.unix_micros(F.col("priv_time")) / bucket_us).alias("_event_bucket"),
        F.pmod(F.xxhash64(*PO), F.lit(max(1, salt))).cast("int").alias("_event_salt"),
    )
    cond = (
        (F.col("ComputerName") == F.col("_host"))
        & (F.col("_bucket") == F.col("_event_bucket"))
        & (F.col("_salt") == F.col("_event_salt"))
        & (F.col("priv_time") >= F.col("rdp_time"))
        & (F.col("priv_time") <= F.col("rdp_time") + F.make_dt_interval(secs=F.lit(horizon_seconds)))
    )
    return left.join(right, cond, "inner").select("ComputerName", "rdp_time", "priv_time", *alert)


def rdp_privilege_stream(
    logins: DataFrame,
    privileges: DataFrame,
    watermark: str | None = STREAM_WATERMARK,
    salt: int = CORRELATION_SALT,
    delivered_once: bool = False,
) -> DataFrame:
    """Remote-desktop logons followed by privilege assignments on the same host."""
    rdp = R.rdp_logons(D.decode_logins(logins, keep=PO)).select(*PO, "ComputerName", "rdp_time")
    priv = R.privilege_events(D.decode_privileges(privileges, keep=PO))
    return correlation_stream(rdp, priv, watermark, salt=salt, delivered_once=delivered_once)


def rdp_process_stream(logins: DataFrame, processes: DataFrame, watermark: str | None = None) -> DataFrame:
    """Remote-desktop logons followed by any process start on the same host."""
    rdp = R.rdp_logons(D.decode_logins(logins, keep=PO)).select(*PO, "ComputerName", "rdp_time")
    procs = R.privilege_events(D.decode_processes(processes, keep=PO))
    return correlation_stream(rdp, procs, watermark)


def detection_streams(
    logins: DataFrame,
    processes: DataFrame,
    correlated: DataFrame,
    as_written: bool = False,
    salt: int = CORRELATION_SALT,
    delivered_once: bool = False,
) -> dict[str, DataFrame]:
    """The four alert streams of the detection job, keyed by alert topic.

    ``correlated`` is the stream joined with remote-desktop logons:
    privilege events, or process starts when ``as_written``. ``salt`` splits a
    busy host in that join. Streams of a message table carry each message once
    (``delivered_once``) and need no state to merge copies.
    """
    if as_written:
        correlation = rdp_process_stream(logins, correlated, watermark=None)
    else:
        correlation = rdp_privilege_stream(logins, correlated, salt=salt, delivered_once=delivered_once)
    return {
        GEO_ALERT_TOPIC: geo_alert_stream(logins, delivered_once),
        BRUTE_FORCE_ALERT_TOPIC: brute_force_stream(logins, delivered_once=delivered_once),
        PROCESS_ALERT_TOPIC: process_alert_stream(processes, delivered_once=delivered_once),
        CORRELATION_ALERT_TOPIC: correlation,
    }


def start_detections(
    streams: Mapping[str, DataFrame],
    sink_root: str | None,
    checkpoint_root: str,
    available_now: bool = False,
    processing_time: str | None = None,
    bootstrap_servers: str | None = None,
) -> list[StreamingQuery]:
    """Start one query per alert topic, each appending encoded alerts to its topic
    (a folder under ``sink_root``, or Kafka) with its own checkpoint, so each
    resumes independently. If one fails to start, those already started are stopped."""
    started: list[StreamingQuery] = []
    try:
        for topic, alerts in streams.items():
            started.append(write_alerts(
                alerts,
                topic,
                f"{checkpoint_root}/{topic}",
                sink_root=sink_root,
                bootstrap_servers=bootstrap_servers,
                available_now=available_now,
                processing_time=processing_time,
            ))
    except BaseException:
        for query in started:
            query.stop()
        raise
    return started


def await_all(queries: list[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait until every query ends; if any fails, stop the others and raise its error.

    Only the given queries are watched, so a failure of an unrelated query in
    the same session does not end this job.
    """
    pending = list(queries)
    try:
        while pending:
            for q in list(pending):
                if q.awaitTermination(poll_seconds):
                    pending.remove(q)
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise
