"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="vigilo-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("vigilo-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", scratch + "/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="vigilo-test-")


def plain_rows(df: DataFrame) -> list[tuple]:
    """Rows as tuples; times as microseconds since the epoch, variants as JSON text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.VariantType):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def same_rows(df: DataFrame, expected) -> None:
    """Assert the DataFrame holds exactly ``expected`` as a multiset of tuples."""
    from collections import Counter

    got = Counter(plain_rows(df))
    want = Counter(tuple(x) for x in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
