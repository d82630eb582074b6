"""Monitoring views: which records look suspicious, and per-topic summaries.

The monitor works on records of several topics in bus envelopes. It keeps
each topic's latest records by arrival order, flags suspicious ones and
summarises them per topic, overall and as a rate. The same operators also
summarise a whole history when the recent-records cap is left out.

A topic is a very hot key: a few topics hold every record. So no view groups
raw records by topic alone. The latest-records cut runs as a salted,
two-level top-N with partial limits on the map side, and the counts are
partial aggregates, so only a bounded number of rows per topic ever reaches
one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilo.config import ALERT_TOPICS, MESSAGE_KEY, RECENT_PER_TOPIC, SUSPICIOUS_SEVERITIES, TOPIC_CATALOG
from vigilo.functions.json import BODY_COLUMNS, lossy_text, member_string, with_body_json

ARRIVAL_ORDER = ("ingest_ts", "partition", "offset")
SUMMARY_COLUMNS = ["topic", "topic_name", "topic_order", "total", "suspicious", "is_clean"]


def _may_name_severity(value: str = "value") -> Column:
    """False only when a body cannot hold a top-level ``severity`` key.

    A JSON key equal to ``severity`` is spelled out or uses ``\\u`` escapes,
    so bodies with neither need no parse at all.
    """
    text = F.col(value).cast("string")
    return (F.instr(text, "severity") > 0) | (F.instr(text, "\\u") > 0)


def flag_suspicious(
    records: DataFrame,
    alert_topics: Sequence[str] = ALERT_TOPICS,
    severities: Sequence[str] = SUSPICIOUS_SEVERITIES,
) -> DataFrame:
    """Add ``is_suspicious`` to envelope records, never null.

    True for any record on an alert topic, or for a JSON object whose
    top-level ``severity`` is exactly one of ``severities``. Only bodies that
    can name a severity are parsed.
    """
    parsed = with_body_json(records, "value", parse_when=_may_name_severity("value"))
    flag = F.col("topic").isin(list(alert_topics)) | member_string("severity").isin(list(severities))
    return parsed.withColumn("is_suspicious", F.coalesce(flag, F.lit(False))).drop(*BODY_COLUMNS)


def catalog_frame(spark: SparkSession, catalog: Sequence[tuple[str, str]] = TOPIC_CATALOG) -> DataFrame:
    """The topic catalog as a small table: ``topic, topic_name, topic_order``."""
    rows = [(topic, name, i + 1) for i, (topic, name) in enumerate(catalog)]
    schema = T.StructType(
        [
            T.StructField("topic", T.StringType(), False),
            T.StructField("topic_name", T.StringType(), False),
            T.StructField("topic_order", T.IntegerType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def with_topic_catalog(records: DataFrame, catalog: Sequence[tuple[str, str]] = TOPIC_CATALOG) -> DataFrame:
    """Keep records of catalogued topics and add ``topic_name`` and ``topic_order``.

    The catalog is a handful of constants, so it is applied as a literal map
    lookup rather than a join.
    """
    names = F.create_map(*[x for topic, name in catalog for x in (F.lit(topic), F.lit(name))])
    orders = F.create_map(*[x for i, (topic, _) in enumerate(catalog) for x in (F.lit(topic), F.lit(i + 1))])
    topics = [topic for topic, _ in catalog]
    return (
        records.filter(F.col("topic").isin(topics))
        .withColumn("topic_name", F.element_at(names, F.col("topic")))
        .withColumn("topic_order", F.element_at(orders, F.col("topic")).cast("int"))
    )


def _arrival_desc() -> list[Column]:
    return [F.col(c).desc() for c in ARRIVAL_ORDER]


def latest_per_group(
    records: DataFrame,
    n: int,
    group: Sequence[str] = ("topic",),
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """The ``n`` latest distinct records of each group, latest first by ``order``.

    Landed copies are identical rows, so ranking with ``dense_rank`` keeps all
    copies of a record together and the distinct step at the end sees at most
    ``n`` records per group.

    The cut runs on two levels. The first ranks within each group and input
    task (salted by the task's partition id), so Spark's partial limit keeps
    at most ``n`` rows per group in every map task and the first shuffle
    spreads a hot group over many reducers. The second ranks within each
    group, and its partial limit again keeps ``n`` rows per group and task.
    No task ever receives more than ``n`` rows per group from each task
    before it, however hot the group. The salt only decides where rows meet,
    never which rows win, so a recomputed task cannot change the result.
    """
    order = list(order) if order is not None else _arrival_desc()
    group = list(group)
    salted = records.withColumn("_salt", F.spark_partition_id())
    first = salted.withColumn("_r", F.dense_rank().over(Window.partitionBy(*group, "_salt").orderBy(*order)))
    first = first.filter(F.col("_r") <= n).drop("_r", "_salt")
    second = first.withColumn("_r", F.dense_rank().over(Window.partitionBy(*group).orderBy(*order)))
    return second.filter(F.col("_r") <= n).drop("_r").distinct()


def latest_per_topic(records: DataFrame, n: int = RECENT_PER_TOPIC) -> DataFrame:
    """Each topic's ``n`` most recently arrived distinct records (arrival is
    ``ingest_ts, partition, offset``), or all of them when there are fewer.

    Records are ranked without their bodies first. That gives each topic's
    cut-off time, one value per topic, and bodies are read only from there on.
    """
    ranked = latest_per_group(records.select("topic", *ARRIVAL_ORDER), n, ("topic",))
    cuts = ranked.groupBy("topic").agg(F.min("ingest_ts").alias("since")).collect()
    if not cuts:
        return records.limit(0)
    recent = reduce(Column.__or__, [(F.col("topic") == c.topic) & (F.col("ingest_ts") >= F.lit(c.since)) for c in cuts])
    return latest_per_group(records.filter((F.col("ingest_ts") >= F.lit(min(c.since for c in cuts))) & recent), n, ("topic",))


def check_topic(topic: str) -> None:
    """Raise an error for a topic outside the catalog."""
    known = [name for name, _ in TOPIC_CATALOG]
    if topic not in known:
        raise ValueError(f"unknown topic {topic!r}; the catalog has {', '.join(known)}")


def topic_feed(recent: DataFrame, topic: str) -> DataFrame:
    """One topic's records newest first: ``position`` (1 for the latest), ``raw``, ``is_suspicious``.

    ``recent`` is already cut to a bounded number of records per topic. A
    topic outside the catalog is an error.
    """
    check_topic(topic)
    flagged = recent.filter(F.col("topic") == topic)
    if "is_suspicious" not in flagged.columns:
        flagged = flag_suspicious(flagged)
    position = F.row_number().over(Window.partitionBy("topic").orderBy(*_arrival_desc()))
    return flagged.select(
        position.cast("int").alias("position"),
        lossy_text("value").alias("raw"),
        "is_suspicious",
    )


def topic_counts(flagged: DataFrame) -> DataFrame:
    """Records and suspicious records per topic: ``topic, total, suspicious``."""
    return flagged.groupBy("topic").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_suspicious")).alias("suspicious"),
    )


def topic_summary(flagged: DataFrame, catalog: Sequence[tuple[str, str]] = TOPIC_CATALOG) -> DataFrame:
    """One row per catalog topic, in catalog order, empty topics included.

    ``topic, topic_name, topic_order, total, suspicious, is_clean``. Counts are
    taken only for catalog topics, so the broadcast side of the join holds at
    most one row per catalog entry, whatever the data size.
    """
    spark = flagged.sparkSession
    counts = topic_counts(flagged.filter(F.col("topic").isin([t for t, _ in catalog])))
    cat = catalog_frame(spark, catalog)
    joined = cat.join(F.broadcast(counts), "topic", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    susp = F.coalesce(F.col("suspicious"), F.lit(0)).cast("long")
    return joined.select(
        "topic",
        "topic_name",
        "topic_order",
        total.alias("total"),
        susp.alias("suspicious"),
        (susp == 0).alias("is_clean"),
    ).orderBy("topic_order")


def overall_summary(summary: DataFrame) -> DataFrame:
    """Grand totals of a topic summary: ``topics, total, suspicious``; empty topics count as topics."""
    return summary.agg(
        F.count(F.lit(1)).alias("topics"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.sum("suspicious"), F.lit(0)).cast("long").alias("suspicious"),
    )


def rate_pct(suspicious_count: Column, total: Column) -> Column:
    """``100 * suspicious / total`` rounded half to even to a whole number; null when total is 0.

    The division is of exact integers, so a true half (1 of 8 is 12.5) stays
    exact and rounds to even (12).
    """
    share = F.try_divide(suspicious_count.cast("double") * F.lit(100.0), total.cast("double"))
    return F.when(total > 0, F.bround(share, 0).cast("int"))


def suspicion_rates(summary: DataFrame) -> DataFrame:
    """Per topic: ``topic, total, suspicious, rate_pct``."""
    return summary.select(
        "topic",
        "total",
        "suspicious",
        rate_pct(F.col("suspicious"), F.col("total")).alias("rate_pct"),
    )


def suspicion_rate(flagged: DataFrame, topic: str) -> DataFrame:
    """Suspicious share of one catalog topic: a single row ``total, suspicious, rate_pct``."""
    check_topic(topic)
    one = flagged.filter(F.col("topic") == topic).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_suspicious")).alias("suspicious"),
    )
    return one.select(
        F.col("total").cast("long").alias("total"),
        F.col("suspicious").cast("long").alias("suspicious"),
        rate_pct(F.col("suspicious"), F.col("total")).alias("rate_pct"),
    )


def message_flags(records: DataFrame, key: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    """One row per distinct message with its suspicion flag: key columns and ``is_suspicious``.

    The flag is computed on the map side, so the deduplicating shuffle moves
    only the key and one boolean per record, never the bodies.
    """
    return flag_suspicious(records).select(*key, "is_suspicious").distinct()
