"""Readers for landed topic tables and live topics.

Every reader returns the bus envelope ``topic, partition, offset, ingest_ts,
value`` with a declared schema; nothing is inferred. A landed topic is a
Parquet file or a directory of Parquet files, one per topic. Live topics come
from a directory that new files land in, or from Kafka.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from vigilo.config import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, EVENT_TOPICS
from vigilo.plans.workspace import configured_root


# Files whose footers are read at the same time.
FOOTER_READERS = 16
_FILE_COLUMNS = "file string, modified long, size long"
# Files that passed the schema check, as far as this process knows.
_checked_here: set[tuple] = set()


class EnvelopeSchemaError(ValueError):
    """Raised when landed files do not carry the declared envelope columns."""


def topic_path(source_dir: str, topic: str) -> str:
    """Location of one landed topic inside a folder of topic tables."""
    return f"{source_dir.rstrip('/')}/{topic}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _unchecked_files(spark: SparkSession, paths: Sequence[str]) -> set[tuple]:
    """Files under ``paths`` that nobody has checked in their present state, as ``(file, modified, size)``."""
    listed = spark.read.format("binaryFile").load(list(paths))
    files = listed.select(F.col("path").alias("file"), F.unix_micros("modificationTime").alias("modified"), F.col("length").alias("size"))
    new = set(map(tuple, files.collect())) - _checked_here
    record = _record_path(spark)
    if new and record:
        try:
            known = spark.read.schema(_FILE_COLUMNS).parquet(record).join(files, ["file", "modified", "size"], "left_semi")
            _checked_here.update(map(tuple, known.collect()))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return new - _checked_here


def _record_path(spark: SparkSession) -> str | None:
    root = configured_root(spark)
    return f"{root}/vigilo/checked_files" if root else None


def check_envelope(spark: SparkSession, *paths: str) -> None:
    """Fail unless every file under ``paths`` has exactly the envelope columns and types.

    Each file's own footer is read, since a merged schema hides a file that
    lacks a column. That happens once: files that passed are recorded in the
    session's shared folder, so that later reads, also those of other sessions,
    look at new and changed files only. Without such a folder, this process remembers them.
    """
    new = sorted(_unchecked_files(spark, paths))
    if not new:
        return
    with ThreadPoolExecutor(FOOTER_READERS) as pool:
        shapes = pool.map(lambda file: _shape(spark.read.parquet(file[0]).schema), new)
        for (file, *_), found in zip(new, shapes, strict=True):
            if found != _shape(ENVELOPE_SCHEMA):
                raise EnvelopeSchemaError(f"{file} has columns {found}, expected {_shape(ENVELOPE_SCHEMA)}")
    _checked_here.update(new)
    record = _record_path(spark)
    if record:
        spark.createDataFrame(new, _FILE_COLUMNS).coalesce(1).write.mode("append").parquet(record)


def read_topic(spark: SparkSession, path: str, check_schema: bool = True) -> DataFrame:
    """Read one landed topic with the declared envelope schema; every stored row is kept."""
    if check_schema:
        check_envelope(spark, path)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_topics(
    spark: SparkSession,
    source_dir: str,
    topics: Iterable[str] = EVENT_TOPICS,
    check_schema: bool = True,
) -> DataFrame:
    """Union of several landed topics, each row keeping its own topic."""
    paths = [topic_path(source_dir, t) for t in topics]
    if check_schema:
        check_envelope(spark, *paths)
    frames = [read_topic(spark, p, check_schema=False) for p in paths]
    return reduce(DataFrame.unionByName, frames)


def _stream_glob(path: str) -> str:
    """A glob that matches ``path`` itself, so a single file works as a stream source."""
    path = path.rstrip("/")
    head, _, last = path.rpartition("/")
    if any(ch in last for ch in "*?[{"):
        return path
    return f"{head}/{{{last}}}"


def read_topic_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a landed topic: each new Parquet file under ``path`` is read once."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_glob(path))


def read_topics_stream(
    spark: SparkSession,
    source_dir: str,
    topics: Iterable[str],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One stream over several landed topics."""
    frames = [read_topic_stream(spark, topic_path(source_dir, t), max_files_per_trigger) for t in topics]
    return reduce(DataFrame.unionByName, frames)


def kafka_source_options(
    bootstrap_servers: str,
    topics: Iterable[str],
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = False,
) -> dict[str, str]:
    """Options for Spark's Kafka source subscribed to ``topics``."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true" if fail_on_data_loss else "false",
    }


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Iterable[str],
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = False,
) -> DataFrame:
    """Stream topics from Kafka as envelopes. Needs the Spark Kafka connector on the classpath.

    Kafka's own ``timestamp`` becomes ``ingest_ts`` because payloads carry a
    ``timestamp`` field of their own.
    """
    opts = kafka_source_options(bootstrap_servers, topics, starting_offsets, fail_on_data_loss)
    raw = spark.readStream.format("kafka").options(**opts).load()
    return raw.select(
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("ingest_ts"),
        F.col("value"),
    ).select(*ENVELOPE_COLUMNS)
