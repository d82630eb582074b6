"""The live monitor: a table of each topic's latest records, kept current by a stream.

Streaming DataFrames cannot rank rows, so each micro-batch is handled in
``foreachBatch``: the batch's records are merged with the previous snapshot
and cut back to the latest ``n`` per topic. Snapshots are never rewritten:

* ``snapshots`` holds one partition per batch id; rows are added with an
  anti-join on ``(batch_id, topic, partition, offset)``, so a batch that
  runs again after a failure only fills in what is missing;
* ``commits`` gets the batch id once its snapshot is complete. Readers and
  the next batch use the latest committed snapshot, so a half-written one is
  never read. A batch finds its predecessor by path (``batch_id = b - 1``),
  so its cost does not grow with the number of batches before it;
* ``counts`` optionally holds, per topic, the records and suspicious records of
  the stream up to each batch.

An updater removes the folders of its own older batches and keeps the last
``KEPT_BATCHES``, so that a reader can finish. Reading the latest state thus
costs the same however long the monitor runs. A restart leaves the last folders
of the run before it.

A snapshot folder belongs to one checkpoint: start a new checkpoint with a
new folder.

Each snapshot is a pure function of the previous one and the batch, so the
result does not depend on how the input was split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from vigilo.config import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, MESSAGE_KEY, RECENT_PER_TOPIC
from vigilo.operators.monitor import flag_suspicious, latest_per_topic, topic_counts

#: Batches whose folders stay for readers that have begun with them.
KEPT_BATCHES = 10
_COMMIT_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("complete", T.BooleanType())])
_COUNTS_SCHEMA = "topic string, total long, suspicious long"
_COMMIT_ROW = T.StructType([T.StructField("complete", T.BooleanType())])


def _read(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).option("ignoreMissingFiles", "true").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def is_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    """True when the snapshot of ``batch_id`` is complete; reads only that batch's commit."""
    commit = _read(spark, f"{root}/commits/batch_id={batch_id}", _COMMIT_ROW)
    return commit is not None and commit.limit(1).count() == 1


def committed_batch(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The latest batch id whose snapshot is complete (optionally below ``before``)."""
    commits = _read(spark, f"{root}/commits", _COMMIT_SCHEMA)
    if commits is None:
        return None
    if before is not None:
        commits = commits.filter(F.col("batch_id") < before)
    row = commits.agg(F.max("batch_id").alias("b")).first()
    return None if row is None else row["b"]


def read_snapshot(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame | None:
    """The latest complete snapshot as envelopes, or that of ``batch_id``."""
    b = batch_id if batch_id is not None else committed_batch(spark, root)
    if b is None:
        return None
    snap = _read(spark, f"{root}/snapshots/batch_id={b}", ENVELOPE_SCHEMA)
    if snap is None:
        return spark.createDataFrame([], ENVELOPE_SCHEMA)
    return snap.select(*ENVELOPE_COLUMNS)


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """``topic, total, suspicious`` of the whole stream up to the latest complete batch of a counting monitor."""
    return _totals(spark, root, committed_batch(spark, root))


def _totals(spark: SparkSession, root: str, batch_id: int | None) -> DataFrame:
    counts = None if batch_id is None else _read(spark, f"{root}/counts/batch_id={batch_id}", _COUNTS_SCHEMA)
    return spark.createDataFrame([], _COUNTS_SCHEMA) if counts is None else counts


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class SnapshotUpdater:
    """``foreachBatch`` function that maintains the snapshot tables under ``root``.

    With ``count`` it also counts records; the stream must then carry each once.
    """

    def __init__(self, root: str, n: int = RECENT_PER_TOPIC, count: bool = False):
        self.root = root
        self.n = n
        self.count = count
        self._own_batches: list[int] = []

    def _add_counts(self, batch: DataFrame, batch_id: int, before: int | None) -> None:
        counts = topic_counts(flag_suspicious(batch)).select("topic", "total", "suspicious")
        totals = counts.unionByName(_totals(batch.sparkSession, self.root, before)).groupBy("topic")
        counts = totals.agg(F.sum("total").alias("total"), F.sum("suspicious").alias("suspicious"))
        existing = _read(batch.sparkSession, f"{self.root}/counts/batch_id={batch_id}", "topic string")
        if existing is not None:
            counts = counts.join(existing, "topic", "left_anti")
        counts.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy("batch_id").parquet(f"{self.root}/counts")

    def _remove_old(self, spark: SparkSession) -> None:
        """Remove the oldest batches that this updater has written; their commits first, so that nobody begins with them."""
        while len(self._own_batches) > KEPT_BATCHES:
            old = self._own_batches.pop(0)
            for table in ("commits", "snapshots", "counts"):
                _remove(spark, f"{self.root}/{table}/batch_id={old}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_committed(spark, self.root, batch_id):
            return
        records = batch.select(*ENVELOPE_COLUMNS)
        if batch_id > 0 and is_committed(spark, self.root, batch_id - 1):
            before = batch_id - 1
        else:
            before = committed_batch(spark, self.root, before=batch_id)
        prev = read_snapshot(spark, self.root, before)
        if prev is not None:
            records = records.unionByName(prev)
        snapshot = latest_per_topic(records, self.n).withColumn("batch_id", F.lit(batch_id).cast("long"))
        existing = _read(spark, f"{self.root}/snapshots/batch_id={batch_id}", ENVELOPE_SCHEMA)
        if existing is not None:
            snapshot = snapshot.join(existing.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")
        snapshot.write.mode("append").partitionBy("batch_id").parquet(f"{self.root}/snapshots")
        if self.count:
            self._add_counts(batch, batch_id, before)
        commit = spark.createDataFrame([(batch_id, True)], _COMMIT_SCHEMA)
        commit.write.mode("append").partitionBy("batch_id").parquet(f"{self.root}/commits")
        if existing is None:  # else an earlier run has written part of it
            self._own_batches.append(batch_id)
        self._remove_old(spark)


def start_live_monitor(
    records: DataFrame,
    root: str,
    checkpoint: str,
    n: int = RECENT_PER_TOPIC,
    available_now: bool = False,
    processing_time: str | None = None,
    count: bool = False,
) -> StreamingQuery:
    """Keep the latest ``n`` records per topic of a stream of envelopes under ``root``, optionally with counts."""
    writer = records.select(*ENVELOPE_COLUMNS).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(SnapshotUpdater(root, n, count))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
