"""The whole system over a message table: typed events, detections, monitor, stop and resume."""

from __future__ import annotations

import os
import shutil

import brute_force as BF
import pytest
from conftest import data_root, plain_rows, same_rows
from pyspark.sql import functions as F

from vigilo.config import ENVELOPE_SCHEMA
from vigilo.operators import monitor as M
from vigilo.plans import batch, streams
from vigilo.sources.topics import read_topics, read_topics_stream
from vigilo.streaming import service

TOPICS = ["login_logs", "process_creation_logs", "privileges_logs", "system_install_logs", "user_create_logs"]


@pytest.fixture()
def odd():
    return os.path.join(data_root(), "odd")


def test_service_resumes_with_late_and_repeated_messages(spark, odd, scratch_dir):
    """Later files arrive first; every file is delivered again after a stop."""
    source, root = scratch_dir + "/source", scratch_dir + "/root"
    for topic in TOPICS:
        rows = spark.read.parquet(f"{odd}/{topic}.parquet")
        middle = rows.agg(F.expr("percentile(unix_micros(ingest_ts), 0.5)")).first()[0]
        for part, test in enumerate((F.unix_micros("ingest_ts") >= middle, F.unix_micros("ingest_ts") < middle)):
            rows.where(test).coalesce(1).write.parquet(f"{scratch_dir}/{part}/{topic}.parquet")
        os.makedirs(f"{source}/{topic}.parquet")
    for turn, part in enumerate((0, 1, 0)):
        for topic in TOPICS:
            folder = f"{scratch_dir}/{part}/{topic}.parquet"
            for name in os.listdir(folder):
                if name.endswith(".parquet"):
                    shutil.copy(f"{folder}/{name}", f"{source}/{topic}.parquet/{turn}-{name}")
        service.run(read_topics_stream(spark, source, TOPICS), root)
    published = {t: spark.read.schema(service.ALERT_SCHEMA).parquet(f"{root}/topics/{t}").count() for t in ("geo_login", "proc_exec", "proc_login")}
    assert published["geo_login"] == len(list(BF.geo_violations(odd)))
    assert published["proc_exec"] == batch.process_alerts(spark, odd).count()
    board = {r.topic: r for r in service.dashboard(spark, root).collect()}
    whole = {r.topic: (r.total, r.suspicious) for r in batch.topic_summary_all(spark, odd).collect()}
    assert len(board) == 7
    for topic, row in board.items():
        assert (row.total, row.suspicious) == ((published[topic],) * 2 if topic in published else whole[topic])
        assert row.recent == min(row.total, 100)


def test_detections_from_landed_equal_the_detection_job(spark, odd):
    same_rows(streams.run_detections_from_landed(spark, odd), plain_rows(streams.run_detections(spark, odd)))


def test_monitor_refuses_unknown_topics(spark, scratch_dir):
    with pytest.raises(ValueError, match="unknown topic"):
        service.start_monitoring(spark, scratch_dir, topics=["login_logs", "nothing"])
    with pytest.raises(ValueError, match="unknown topic"):
        M.check_topic("nothing")


def test_service_runs_side_by_side_until_stopped(spark, odd, scratch_dir):
    root = scratch_dir + "/root"
    records = read_topics_stream(spark, odd, TOPICS)
    queries = service.start_landing(records, root, "1 second")
    try:
        queries += service.start_detecting(spark, root, "1 second") + service.start_monitoring(spark, root, "1 second")
        for _ in range(2):  # alerts are published in the first turn and followed in the second
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    board = {r.topic: r.total for r in service.dashboard(spark, root).collect()}
    assert board["geo_login"] == batch.geo_violations(spark, odd).count()
    assert board["login_logs"] == batch.decode_logins(spark, odd).count()
