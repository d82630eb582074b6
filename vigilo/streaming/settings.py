"""Session settings for long-running detection streams.

Stateful streams keep their state in the state store. The default store holds
it on the JVM heap; RocksDB keeps it off-heap and on local disk, so windows
and join buffers of a busy week do not pressure executor memory, and
changelog checkpointing uploads only what changed in each batch. The number
of state partitions is fixed by a query's first checkpoint, so it has to be
chosen before the first start.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def streaming_settings(state_partitions: int | None = None, rocksdb: bool = True) -> dict[str, str]:
    """Settings for detection streams: the state store and the number of state partitions."""
    settings = {}
    if rocksdb:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
        settings["spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"] = "true"
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    return settings


def configure_streaming(spark: SparkSession, state_partitions: int | None = None, rocksdb: bool = True) -> None:
    """Apply ``streaming_settings`` to a session before starting new queries.

    Queries resuming from a checkpoint keep the store and partition count they
    started with.
    """
    for key, value in streaming_settings(state_partitions, rocksdb).items():
        spark.conf.set(key, value)


PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def default_state_store(spark: SparkSession) -> Iterator[None]:
    """Start queries inside this block on RocksDB, unless the session names a state store.

    A streaming query copies the session's settings when it starts, so the
    session is restored as soon as the block ends while the queries started in
    it keep RocksDB for their whole life (and their checkpoint records it).
    """
    if spark.conf.get(PROVIDER_CONF, None) is not None:
        yield
        return
    chosen = streaming_settings()
    previous = {k: spark.conf.get(k, None) for k in chosen}
    for key, value in chosen.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
