"""Schemas, topic names and the detection defaults.

Everything a deployment tunes lives here as plain values: the allow-list of
countries, the process rules, the monitor's topic catalog and the window and
watermark settings. Operators take these as default arguments, so callers
can pass their own without editing the library.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The bus envelope every landed topic table carries, in this column order.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

# Identity of one bus message; rows repeating it are landed copies.
MESSAGE_KEY = ["topic", "partition", "offset"]

# Raw event topics.
LOGIN_TOPIC = "login_logs"
PROCESS_TOPIC = "process_creation_logs"
PRIVILEGE_TOPIC = "privileges_logs"
INSTALL_TOPIC = "system_install_logs"
USER_CREATE_TOPIC = "user_create_logs"
REGISTRY_TOPIC = "registry_key_logs"

EVENT_TOPICS = [
    LOGIN_TOPIC,
    PROCESS_TOPIC,
    PRIVILEGE_TOPIC,
    INSTALL_TOPIC,
    USER_CREATE_TOPIC,
    REGISTRY_TOPIC,
]

# Alert topics written by the detection job.
BRUTE_FORCE_ALERT_TOPIC = "proc_login"
GEO_ALERT_TOPIC = "geo_login"
PROCESS_ALERT_TOPIC = "proc_exec"
CORRELATION_ALERT_TOPIC = "rdp_priv"

# Declared fields of the three event kinds that detections read, in order.
# Every field is a string except the login `success` flag.
LOGIN_SCHEMA = T.StructType(
    [
        T.StructField("EventCode", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ComputerName", T.StringType()),
        T.StructField("src_ip", T.StringType()),
        T.StructField("geo", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("LogonType", T.StringType()),
    ]
)
PROCESS_SCHEMA = T.StructType(
    [
        T.StructField("EventCode", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ComputerName", T.StringType()),
        T.StructField("NewProcessName", T.StringType()),
        T.StructField("ProcessCreator", T.StringType()),
        T.StructField("ProcessCommandLine", T.StringType()),
    ]
)
PRIVILEGE_SCHEMA = T.StructType(
    [
        T.StructField("EventCode", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ComputerName", T.StringType()),
        T.StructField("AccountName", T.StringType()),
        T.StructField("Privilege", T.StringType()),
    ]
)

TOPIC_SCHEMAS = {
    LOGIN_TOPIC: LOGIN_SCHEMA,
    PROCESS_TOPIC: PROCESS_SCHEMA,
    PRIVILEGE_TOPIC: PRIVILEGE_SCHEMA,
}

# Countries from which a login raises no country alert; compared exactly.
ALLOWED_COUNTRIES = ["USA", "Germany", "Netherlands", "India", "Singapore", "Egypt"]


@dataclass(frozen=True)
class ProcessRule:
    """A parent-process rule: parent file name, child word, severity, technique."""

    parent: str
    child_contains: str
    severity: str
    technique: str


# The four process rules, in priority order: when several match, the last wins.
# Technique labels are the ATT&CK id, " - ", then a description.
PROCESS_RULES = [
    ProcessRule("winword.exe", "powershell", "high", "T1059.001 - PowerShell (Possible phishing macro execution)"),
    ProcessRule("excel.exe", "cmd", "high", "T1059.003 - Command Shell (Macro execution)"),
    ProcessRule("chrome.exe", "psexec", "critical", "T1569.002 - Service Execution (Possible lateral movement)"),
    ProcessRule("explorer.exe", "temp", "high", "T1036 - Masquerading (Execution from Temp directory)"),
]
UNMATCHED_SEVERITY = "low"

# Alert labels.
GEO_ALERT_TYPE = "geo_violation"
GEO_SEVERITY = "high"
BRUTE_FORCE_ALERT_TYPE = "bruteforce_attempt"
BRUTE_FORCE_SEVERITY = "critical"
CORRELATION_ALERT_TYPE = "rdp_privilege_correlation"
CORRELATION_SEVERITY = "high"
CORRELATION_TECHNIQUE = "T1078"

# Remote-desktop logon: a successful logon (4624) of logon type 10.
RDP_EVENT_CODE = "4624"
RDP_LOGON_TYPE = "10"

# Brute-force detection window, slide and threshold.
BRUTE_FORCE_WINDOW = "2 minutes"
BRUTE_FORCE_SLIDE = "30 seconds"
BRUTE_FORCE_THRESHOLD = 5
STREAM_WATERMARK = "5 minutes"

# Logon-to-privilege correlation horizon, in seconds (10 minutes).
CORRELATION_HORIZON_SECONDS = 600

# Monitor topic catalog, in display order: (topic, label).
TOPIC_CATALOG = [
    ("login_logs", "User Login Events"),
    ("process_creation_logs", "Process Creation Events"),
    ("system_install_logs", "Software Install Events"),
    ("user_create_logs", "User Account Creation"),
    ("proc_login", "Suspicious Process Logins"),
    ("geo_login", "Suspicious Geolocation Alerts"),
    ("proc_exec", "Suspicious Process Execution"),
]
# Topics whose every record counts as suspicious.
ALERT_TOPICS = ["proc_login", "geo_login", "proc_exec"]
# Top-level severities that make a monitored record suspicious.
SUSPICIOUS_SEVERITIES = ["high", "critical"]
# Records the monitor keeps per topic.
RECENT_PER_TOPIC = 100

MONITORED_TOPICS = [t for t, _ in TOPIC_CATALOG if t not in ALERT_TOPICS]

# JSON encoding of alerts: UTC times cut to milliseconds, null fields left out.
ALERT_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}
