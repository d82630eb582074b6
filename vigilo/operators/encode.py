"""Encoding alerts and events as JSON messages for their topics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.config import ALERT_JSON_OPTIONS, TOPIC_SCHEMAS
from vigilo.functions.json import with_body_json
from vigilo.operators.decode import decode_events


def encode_json(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One compact JSON object per row as ``value``.

    Keys follow the column order, null fields are left out and times are
    written in UTC as ``yyyy-MM-ddTHH:mm:ss.SSSZ``, cut to milliseconds.
    """
    cols = list(columns) if columns is not None else df.columns
    return df.select(F.to_json(F.struct(*cols), ALERT_JSON_OPTIONS).alias("value"))


def encode_alerts(alerts: Mapping[str, DataFrame]) -> DataFrame:
    """Encoded alerts of several kinds, addressed to their topics: ``alert_topic, value``.

    ``alerts`` maps each alert topic to its alerts, columns in message order.
    """
    frames = [
        encode_json(df).select(F.lit(topic).alias("alert_topic"), "value") for topic, df in alerts.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def route_events(
    envelopes: Mapping[str, DataFrame],
    schemas: Mapping[str, object] = TOPIC_SCHEMAS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Re-encode decoded events as canonical JSON addressed to their topic: ``topic, value``.

    Only bodies that are one valid UTF-8 JSON object without repeated keys are
    routed. Each becomes a compact object of its declared fields that are not
    null, in declared order, with the text that the decoders give them.
    """
    frames = []
    for topic, envelope in envelopes.items():
        schema = schemas[topic]
        valid = with_body_json(envelope.select(*keep, "value")).filter(F.col("_is_object")).select(*keep, "value")
        encoded = decode_events(valid, schema, keep).select(
            *keep,
            F.lit(topic).alias("topic"),
            F.to_json(F.struct(*[f.name for f in schema.fields]), ALERT_JSON_OPTIONS).alias("value"),
        )
        frames.append(encoded)
    return reduce(DataFrame.unionByName, frames)
