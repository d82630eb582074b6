"""Body validation and per-topic decode quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.config import EVENT_TOPICS, MESSAGE_KEY
from vigilo.functions.json import STATUS_OK, member_string, status_of, with_body_json
from vigilo.functions.time import parse_event_time


def validate_records(envelope: DataFrame, key: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    """One row per distinct message: key columns and ``status``."""
    return with_body_json(envelope.select(*key, "value")).select(*key, status_of().alias("status")).distinct()


def decode_quality(envelope: DataFrame, topics: Sequence[str] = EVENT_TOPICS, key: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    """``landed_rows``, ``messages``, ``invalid`` and ``no_time`` of each of ``topics``, zeros for one without rows.

    ``invalid`` counts messages whose body is not a UTF-8 JSON object without
    repeated keys; ``no_time`` counts valid object messages whose top-level
    ``timestamp`` is absent, not a string, or not a readable time.

    Bodies are checked on the map side. The first aggregation merges copies
    of each message (moving only the key, two flags and a copy count), the
    second folds the messages into one row per topic with partial counts.
    """
    status = status_of()
    ts = member_string("timestamp")
    flags = with_body_json(envelope.select(*key, "value")).select(
        *key,
        (status != F.lit(STATUS_OK)).alias("_invalid"),
        ((status == F.lit(STATUS_OK)) & parse_event_time(ts).isNull()).alias("_no_time"),
    )
    per_message = flags.groupBy(*key, "_invalid", "_no_time").agg(F.count(F.lit(1)).alias("_copies"))
    counts = per_message.groupBy("topic").agg(
        F.sum("_copies").cast("long").alias("landed_rows"),
        F.count(F.lit(1)).cast("long").alias("messages"),
        F.count_if(F.col("_invalid")).cast("long").alias("invalid"),
        F.count_if(F.col("_no_time")).cast("long").alias("no_time"),
    )
    listed = envelope.sparkSession.createDataFrame([(topic,) for topic in topics], "topic string")
    return listed.join(counts, "topic", "left").fillna(0)
