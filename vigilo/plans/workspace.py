"""Where jobs keep the tables, sinks and checkpoints they write.

Jobs write under the cluster's shared checkpoint folder, the session setting
``spark.checkpoint.dir``, so that every executor and a restarted driver see
the same files. Only a local session with no such setting gets a fresh
private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def configured_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder that the session names, if any."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_CONF, None)
    return root.rstrip("/") if root else None


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without one gets a new folder under the system temporary
    directory, which is then also set as its checkpoint folder. A cluster
    session without one is an error: machine-local folders are not shared.
    """
    root = configured_root(spark)
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="vigilo-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/vigilo/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the shared root, and read back.

    Steps that share it read only the columns they need instead of repeating
    the work before it, and a lost executor loses none of it.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
