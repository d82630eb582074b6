"""Each batch job against the DuckDB SQL that states its result."""

from __future__ import annotations

import datetime
from collections import Counter

import duckdb
import pytest
from conftest import plain_rows

from vigilo.plans import batch as B
from vigilo.plans import batch_sql as Q

TOPICS = [
    "login_logs",
    "process_creation_logs",
    "privileges_logs",
    "system_install_logs",
    "user_create_logs",
    "registry_key_logs",
]
JOBS = {
    "read_topic": Q.LOGIN_TOPIC_ROWS_SQL,
    "read_topics": Q.ALL_TOPIC_ROWS_SQL,
    "land_topics": Q.LANDED_MESSAGES_SQL,
    "record_status": Q.MESSAGE_STATUS_SQL,
    "decode_logins": Q.DECODED_LOGINS_SQL,
    "decode_processes": Q.DECODED_PROCESSES_SQL,
    "decode_privileges": Q.DECODED_PRIVILEGES_SQL,
    "with_event_time": Q.LOGIN_EVENT_TIMES_SQL,
    "failed_logins": Q.FAILED_LOGINS_SQL,
    "rdp_logons": Q.RDP_LOGONS_SQL,
    "privilege_events": Q.PRIVILEGE_EVENTS_SQL,
    "geo_violations": Q.GEO_VIOLATIONS_SQL,
    "classify_processes": Q.CLASSIFIED_PROCESSES_SQL,
    "process_alerts": Q.PROCESS_ALERTS_SQL,
    "process_alerts_child": Q.PROCESS_CHILD_ALERTS_SQL,
    "correlate_rdp_privilege": Q.RDP_PRIVILEGE_PAIRS_SQL,
    "correlate_rdp_process": Q.RDP_PROCESS_PAIRS_SQL,
    "correlate_rdp_privilege_normalized": Q.NORMALIZED_RDP_PRIVILEGE_PAIRS_SQL,
    "failed_login_windows": Q.FAILED_LOGIN_WINDOWS_SQL,
    "brute_force_alerts": Q.BRUTE_FORCE_ALERTS_SQL,
    "failed_login_tumbling": Q.FAILED_LOGIN_TUMBLING_SQL,
    "flag_suspicious": Q.SUSPICIOUS_FLAGS_SQL,
    "with_topic_catalog": Q.CATALOGUED_MESSAGES_SQL,
    "latest_per_topic": Q.LATEST_PER_TOPIC_SQL,
    "topic_summary": Q.RECENT_TOPIC_SUMMARY_SQL,
    "overall_summary": Q.RECENT_OVERALL_SUMMARY_SQL,
    "suspicion_rate": Q.INSTALL_SUSPICION_RATE_SQL,
    "topic_summary_all": Q.TOPIC_SUMMARY_SQL,
    "suspicion_rate_all": Q.SUSPICION_RATES_SQL,
    "overall_summary_all": Q.OVERALL_SUMMARY_SQL,
    "top_attacking_sources": Q.TOP_ATTACKING_SOURCES_SQL,
    "arrival_lateness": Q.ARRIVAL_LATENESS_SQL,
    "alerts_per_day": Q.ALERTS_PER_DAY_SQL,
    "host_activity": Q.HOST_ACTIVITY_SQL,
}
EPOCH = datetime.datetime(1970, 1, 1)


def _plain(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return (v - EPOCH) // datetime.timedelta(microseconds=1)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TOPICS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_equals_its_sql(spark, folder, duck, job):
    want = Counter(tuple(_plain(x) for x in row) for row in duck.execute(JOBS[job]).fetchall())
    got = Counter(tuple(_plain(x) for x in row) for row in plain_rows(getattr(B, job)(spark, folder)))
    assert got == want
