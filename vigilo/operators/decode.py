"""Decoding envelopes into typed events, and merging landed copies.

Decoders are narrow projections: they add no shuffle and run inside
whole-stage code generation. Deduplication is a separate step so that each
job can filter and project first and shuffle only the rows and columns it
keeps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilo.config import LOGIN_SCHEMA, PRIVILEGE_SCHEMA, PROCESS_SCHEMA
from vigilo.functions.json import (
    lossy_text,
    object_parse_ok,
    parse_object_array,
    with_body_json,
)
from vigilo.functions.time import parse_event_time

ENVELOPE_KEEP = ("partition", "offset", "ingest_ts")


def distinct_messages(df: DataFrame, key: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """One row per message.

    Landed copies of a message share its key and are identical in every
    column, and every column here is computed from the message alone, so
    grouping on all columns equals grouping on the key. Grouping on all
    columns keeps Spark's hash aggregation; ``dropDuplicates`` would fall back
    to sort aggregation for string columns. A landed message table holds each
    message once and needs no merging.
    """
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"message key columns {missing} are not in {df.columns}")
    return df.distinct()


def decode_events(
    envelope: DataFrame, schema: T.StructType, keep: Sequence[str] = ENVELOPE_KEEP
) -> DataFrame:
    """Envelope columns in ``keep`` followed by the declared fields of ``schema``.

    A body that is not exactly one UTF-8 JSON object gives all fields null; the
    row stays.

    The body is parsed once. The parse result is unpacked with ``inline_outer``,
    a generator, so a later filter on a decoded field stays above it instead
    of being pushed below with the whole parse copied into the condition.
    """
    fields = [f.name for f in schema.fields]
    parsed = envelope.select(*keep, "value", parse_object_array("value", schema).alias("_parsed"))
    checked = parsed.select(*keep, object_parse_ok("value", F.col("_parsed")).alias("_ok"), "_parsed")
    unpacked = checked.select(*keep, "_ok", F.inline_outer(F.slice("_parsed", 1, 1)))
    return unpacked.select(*keep, *[F.when(F.col("_ok"), F.col(f)).alias(f) for f in fields])


def decode_logins(envelope: DataFrame, keep: Sequence[str] = ENVELOPE_KEEP) -> DataFrame:
    """Login events: ``EventCode, timestamp, event_type, ComputerName, src_ip, geo, success, LogonType``."""
    return decode_events(envelope, LOGIN_SCHEMA, keep)


def decode_processes(envelope: DataFrame, keep: Sequence[str] = ENVELOPE_KEEP) -> DataFrame:
    """Process starts: ``EventCode, timestamp, event_type, ComputerName, NewProcessName, ProcessCreator, ProcessCommandLine``."""
    return decode_events(envelope, PROCESS_SCHEMA, keep)


def decode_privileges(envelope: DataFrame, keep: Sequence[str] = ENVELOPE_KEEP) -> DataFrame:
    """Privilege assignments: ``EventCode, timestamp, event_type, ComputerName, AccountName, Privilege``."""
    return decode_events(envelope, PRIVILEGE_SCHEMA, keep)


def with_event_time(df: DataFrame, source: str = "timestamp", target: str = "event_time") -> DataFrame:
    """Add the UTC instant named by the ISO text in ``source``; null when unreadable."""
    return df.withColumn(target, parse_event_time(source))


def decode_any(envelope: DataFrame) -> DataFrame:
    """Any message as a JSON value: ``topic, partition, offset, ingest_ts, raw, is_json, payload``.

    ``payload`` is a VARIANT holding the parsed body when ``is_json`` is true.
    """
    return with_body_json(envelope).select(
        "topic",
        "partition",
        "offset",
        "ingest_ts",
        lossy_text("value").alias("raw"),
        F.col("_is_json").alias("is_json"),
        F.col("_json").alias("payload"),
    )
