"""DuckDB SQL stating what several batch jobs return, used to check them.

Each constant is one DuckDB query over the topic tables registered as views
named after them (``login_logs``, ...). The shared pieces spell out the
decoding rules in SQL: a body counts only when it is valid UTF-8 holding one
JSON object (``json_valid`` rejects text after the value; non-numbers such as
NaN are rejected separately), a repeated key keeps its last value
(``json_each`` lists members in document order), strings stay as sent and
other values become their compact JSON text, and ``success`` is set only by
a JSON boolean. Times follow the ISO shape with hours, minutes, seconds and
offsets in range; text without an offset is UTC. Timestamps are returned as
UTC ``TIMESTAMP`` values.
"""

from __future__ import annotations

LOGIN_FIELDS = ["EventCode", "timestamp", "event_type", "ComputerName", "src_ip", "geo", "success", "LogonType"]
PROCESS_FIELDS = [
    "EventCode",
    "timestamp",
    "event_type",
    "ComputerName",
    "NewProcessName",
    "ProcessCreator",
    "ProcessCommandLine",
]
PRIVILEGE_FIELDS = ["EventCode", "timestamp", "event_type", "ComputerName", "AccountName", "Privilege"]

_NOT_A_NUMBER = """regexp_matches(regexp_replace(body, '"(?:[^"\\\\]|\\\\.)*"', '', 'g'), 'NaN|Infinity')"""


def _q(name: str) -> str:
    return '"' + name + '"'


def _member(field: str, boolean: bool) -> str:
    if boolean:
        return f"max(CASE WHEN key = '{field}' AND t = 'BOOLEAN' THEN v = 'true' END) AS {_q(field)}"
    return f"max(CASE WHEN key = '{field}' THEN v END) AS {_q(field)}"


def _decoded(table: str, fields: list[str], name: str = "decoded") -> str:
    """CTEs ending in ``name``: one row per message of ``table`` with its declared fields."""
    keys = ", ".join(f"'{f}'" for f in fields)
    members = ",\n    ".join(_member(f, f == "success") for f in fields)
    cols = ", ".join(f"f.{_q(f)}" for f in fields)
    p = name + "_"
    return f"""{p}src AS (SELECT DISTINCT "partition", "offset", ingest_ts, value FROM {table}),
{p}txt AS (SELECT *, try(decode(value)) AS body FROM {p}src),
{p}objects AS (
  SELECT "partition", "offset", body FROM {p}txt
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AND NOT {_NOT_A_NUMBER}
),
{p}members AS (
  SELECT o."partition", o."offset", e.key, e.type AS t,
    CASE WHEN e.type = 'VARCHAR' THEN json_extract_string(e.value, '$')
         WHEN e.type = 'NULL' THEN NULL ELSE CAST(e.value AS VARCHAR) END AS v,
    row_number() OVER (PARTITION BY o."partition", o."offset", e.key ORDER BY e.id DESC) AS rn
  FROM {p}objects o, json_each(o.body) AS e
  WHERE e.key IN ({keys})
),
{p}fields AS (
  SELECT "partition", "offset",
    {members}
  FROM {p}members WHERE rn = 1 GROUP BY ALL
),
{name} AS (
  SELECT s."partition", s."offset", s.ingest_ts, {cols}
  FROM {p}src s LEFT JOIN {p}fields f ON s."partition" = f."partition" AND s."offset" = f."offset"
)"""


_ISO = (
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]{1,6})?"
    "(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)?'"
)


def _time(expr: str) -> str:
    """UTC time named by ISO text, or null."""
    iso = f"replace({expr}, ' ', 'T')"
    zoned = f"CASE WHEN regexp_matches({expr}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {iso} ELSE {iso} || 'Z' END"
    return f"CASE WHEN regexp_full_match({expr}, {_ISO}) THEN timezone('UTC', try_cast({zoned} AS TIMESTAMPTZ)) END"


_LOGINS = _decoded("login_logs", LOGIN_FIELDS)
_PROCESSES = _decoded("process_creation_logs", PROCESS_FIELDS)
_PRIVILEGES = _decoded("privileges_logs", PRIVILEGE_FIELDS)
_ALLOWED = "('USA', 'Germany', 'Netherlands', 'India', 'Singapore', 'Egypt')"

DECODED_LOGINS_SQL = f"""WITH {_LOGINS}
SELECT "partition", "offset", ingest_ts, {", ".join(_q(f) for f in LOGIN_FIELDS)} FROM decoded"""

DECODED_PROCESSES_SQL = f"""WITH {_PROCESSES}
SELECT "partition", "offset", ingest_ts, {", ".join(_q(f) for f in PROCESS_FIELDS)} FROM decoded"""

DECODED_PRIVILEGES_SQL = f"""WITH {_PRIVILEGES}
SELECT "partition", "offset", ingest_ts, {", ".join(_q(f) for f in PRIVILEGE_FIELDS)} FROM decoded"""

LOGIN_EVENT_TIMES_SQL = f"""WITH {_LOGINS}
SELECT "partition", "offset", "timestamp", {_time('"timestamp"')} AS event_time FROM decoded"""

FAILED_LOGINS_SQL = f"""WITH {_LOGINS}
SELECT "partition", "offset", src_ip, "ComputerName", geo, "timestamp", {_time('"timestamp"')} AS event_time
FROM decoded WHERE success = false"""

RDP_LOGONS_SQL = f"""WITH {_LOGINS}
SELECT "partition", "offset", src_ip, "ComputerName", {_time('"timestamp"')} AS rdp_time
FROM decoded WHERE "EventCode" = '4624' AND "LogonType" = '10'"""

PRIVILEGE_EVENTS_SQL = f"""WITH {_PRIVILEGES}
SELECT "partition", "offset", "ComputerName", {_time('"timestamp"')} AS priv_time FROM decoded"""

GEO_VIOLATIONS_SQL = f"""WITH {_LOGINS}
SELECT src_ip, "timestamp", geo, 'geo_violation' AS alert_type, 'high' AS severity
FROM decoded WHERE geo IS NOT NULL AND geo NOT IN {_ALLOWED}"""

# Process rules in priority order; the CASE lists them last first, so the last match wins.
_RULES = [
    ("winword.exe", "powershell", "high", "T1059.001 - PowerShell (Possible phishing macro execution)"),
    ("excel.exe", "cmd", "high", "T1059.003 - Command Shell (Macro execution)"),
    ("chrome.exe", "psexec", "critical", "T1569.002 - Service Execution (Possible lateral movement)"),
    ("explorer.exe", "temp", "high", "T1036 - Masquerading (Execution from Temp directory)"),
]


def _rule_case(column: int, match_child: bool) -> str:
    arms = []
    for parent, child, severity, technique in reversed(_RULES):
        cond = f"lower(\"ProcessCreator\") = '{parent}'"
        if match_child:
            cond += f" AND contains(lower(\"NewProcessName\"), '{child}')"
        arms.append(f"WHEN {cond} THEN '{(severity, technique)[column]}'")
    return "CASE " + " ".join(arms) + " END"


def _process_sql(match_child: bool, alerts_only: bool) -> str:
    cols = ", ".join(_q(f) for f in PROCESS_FIELDS)
    severity = f"coalesce({_rule_case(0, match_child)}, 'low')"
    where = f" WHERE {_rule_case(1, match_child)} IS NOT NULL" if alerts_only else ""
    return f"""WITH {_PROCESSES}
SELECT {cols}, {severity} AS severity, {_rule_case(1, match_child)} AS mitre_technique FROM decoded{where}"""


CLASSIFIED_PROCESSES_SQL = _process_sql(match_child=False, alerts_only=False)
PROCESS_ALERTS_SQL = _process_sql(match_child=False, alerts_only=True)
PROCESS_CHILD_ALERTS_SQL = _process_sql(match_child=True, alerts_only=True)


def _windows(size_s: int, slide_s: int, having: str = "") -> str:
    per = size_s // slide_s
    return f"""WITH {_LOGINS},
failures AS (
  SELECT src_ip, epoch_us({_time('"timestamp"')}) AS us FROM decoded
  WHERE success = false AND {_time('"timestamp"')} IS NOT NULL
),
spread AS (
  SELECT src_ip, (floor(us / {slide_s * 1_000_000}) - k) * {slide_s * 1_000_000} AS start_us
  FROM failures, range({per}) AS r(k)
)
SELECT src_ip, make_timestamp(CAST(start_us AS BIGINT)) AS start_time,
  make_timestamp(CAST(start_us AS BIGINT) + {size_s * 1_000_000}) AS end_time, count(*) AS failed_count
FROM spread GROUP BY src_ip, start_us{having}"""


FAILED_LOGIN_WINDOWS_SQL = _windows(120, 30)
FAILED_LOGIN_TUMBLING_SQL = _windows(120, 120)
BRUTE_FORCE_ALERTS_SQL = f"""SELECT *, 'bruteforce_attempt' AS alert_type, 'critical' AS severity FROM (
{_windows(120, 30, " HAVING count(*) >= 5")}
)"""


def _correlation(table: str, fields: list[str]) -> str:
    return f"""WITH {_LOGINS},
{_decoded(table, fields, "events")},
logons AS (
  SELECT "ComputerName" AS host, {_time('"timestamp"')} AS rdp_time FROM decoded
  WHERE "EventCode" = '4624' AND "LogonType" = '10'
),
other AS (SELECT "ComputerName" AS host, {_time('"timestamp"')} AS priv_time FROM events)
SELECT l.host AS "ComputerName", l.rdp_time, o.priv_time, 'rdp_privilege_correlation' AS alert_type,
  'high' AS severity, 'T1078' AS mitre_technique
FROM logons l JOIN other o ON l.host = o.host
WHERE o.priv_time BETWEEN l.rdp_time AND l.rdp_time + INTERVAL 10 MINUTE"""


RDP_PRIVILEGE_PAIRS_SQL = _correlation("privileges_logs", PRIVILEGE_FIELDS)


def _host_key(expr: str) -> str:
    """Host name without domain suffix or hyphens, upper case."""
    return f"upper(replace(split_part({expr}, '.', 1), '-', ''))"


NORMALIZED_RDP_PRIVILEGE_PAIRS_SQL = f"""WITH {_LOGINS},
{_decoded("privileges_logs", PRIVILEGE_FIELDS, "events")},
logons AS (
  SELECT {_host_key('"ComputerName"')} AS host, {_time('"timestamp"')} AS rdp_time FROM decoded
  WHERE "EventCode" = '4624' AND "LogonType" = '10'
),
other AS (SELECT {_host_key('"ComputerName"')} AS host, {_time('"timestamp"')} AS priv_time FROM events)
SELECT l.host AS "ComputerName", l.rdp_time, o.priv_time, 'rdp_privilege_correlation' AS alert_type,
  'high' AS severity, 'T1078' AS mitre_technique
FROM logons l JOIN other o ON l.host = o.host
WHERE o.priv_time BETWEEN l.rdp_time AND l.rdp_time + INTERVAL 10 MINUTE"""
RDP_PROCESS_PAIRS_SQL = _correlation("process_creation_logs", PROCESS_FIELDS)

_ALL_TOPICS = [
    "login_logs",
    "process_creation_logs",
    "privileges_logs",
    "system_install_logs",
    "user_create_logs",
    "registry_key_logs",
]
_MONITORED = ["login_logs", "process_creation_logs", "system_install_logs", "user_create_logs"]


def _union(tables: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT topic, \"partition\", \"offset\", ingest_ts, value FROM {t}" for t in tables)


LOGIN_TOPIC_ROWS_SQL = 'SELECT topic, "partition", "offset", ingest_ts, value FROM login_logs'
ALL_TOPIC_ROWS_SQL = _union(_ALL_TOPICS)
LANDED_MESSAGES_SQL = f"SELECT DISTINCT * FROM ({_union(_ALL_TOPICS)})"

_CATALOG = """catalog(topic, topic_name, topic_order) AS (VALUES
  ('login_logs', 'User Login Events', 1),
  ('process_creation_logs', 'Process Creation Events', 2),
  ('system_install_logs', 'Software Install Events', 3),
  ('user_create_logs', 'User Account Creation', 4),
  ('proc_login', 'Suspicious Process Logins', 5),
  ('geo_login', 'Suspicious Geolocation Alerts', 6),
  ('proc_exec', 'Suspicious Process Execution', 7))"""

CATALOGUED_MESSAGES_SQL = f"""WITH {_CATALOG},
msgs AS (SELECT DISTINCT topic, "partition", "offset" FROM ({_union(_ALL_TOPICS)}))
SELECT m.topic, m."partition", m."offset", c.topic_name, CAST(c.topic_order AS INTEGER) AS topic_order
FROM msgs m JOIN catalog c ON m.topic = c.topic"""

_LATEST = f"""msgs AS (SELECT DISTINCT * FROM ({_union(_MONITORED)})),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY ingest_ts DESC, "partition" DESC, "offset" DESC) AS pos
  FROM msgs
)"""

LATEST_PER_TOPIC_SQL = f"""WITH {_LATEST}
SELECT topic, "partition", "offset", ingest_ts, value FROM ranked WHERE pos <= 100"""


def _checked(source: str) -> str:
    """CTEs ending in ``checked``: messages with ``status`` and top-level ``severity``."""
    return f"""base AS ({source}),
txt AS (SELECT *, try(decode(value)) AS body FROM base),
valid AS (
  SELECT topic, "partition", "offset", json_type(body) AS root,
    json_type(body, '$.severity') AS severity_type, json_extract_string(body, '$.severity') AS severity,
    json_type(body, '$.timestamp') AS ts_type, json_extract_string(body, '$.timestamp') AS ts
  FROM txt WHERE body IS NOT NULL AND json_valid(body) AND NOT {_NOT_A_NUMBER}
),
repeated AS (
  SELECT DISTINCT v.topic, v."partition", v."offset"
  FROM (SELECT x.* FROM txt x SEMI JOIN valid y ON x.topic = y.topic AND x."partition" = y."partition"
        AND x."offset" = y."offset") v, json_tree(v.body) AS t
  WHERE t.parent IS NOT NULL
  GROUP BY v.topic, v."partition", v."offset", t.parent, t.key HAVING count(*) > 1
),
checked AS (
  SELECT x.*, v.severity_type, v.severity, v.ts_type, v.ts,
    CASE WHEN x.value IS NULL THEN 'null_body'
         WHEN x.body IS NULL THEN 'bad_utf8'
         WHEN v."offset" IS NULL OR r."offset" IS NOT NULL THEN 'not_json'
         WHEN v.root <> 'OBJECT' THEN 'not_object'
         ELSE 'ok' END AS status
  FROM txt x
  LEFT JOIN valid v ON x.topic = v.topic AND x."partition" = v."partition" AND x."offset" = v."offset"
  LEFT JOIN repeated r ON x.topic = r.topic AND x."partition" = r."partition" AND x."offset" = r."offset"
),
flagged AS (
  SELECT *, coalesce(topic IN ('proc_login', 'geo_login', 'proc_exec')
    OR (status = 'ok' AND severity_type = 'VARCHAR' AND severity IN ('high', 'critical')), false) AS is_suspicious
  FROM checked
)"""


MESSAGE_STATUS_SQL = f"""WITH {_checked("SELECT DISTINCT * FROM (" + _union(_ALL_TOPICS) + ")")}
SELECT topic, "partition", "offset", status FROM checked"""

SUSPICIOUS_FLAGS_SQL = f"""WITH {_checked("SELECT DISTINCT * FROM (" + _union(_MONITORED) + ")")}
SELECT topic, "partition", "offset", is_suspicious FROM flagged"""


def _summary(source: str) -> str:
    return f"""WITH {_CATALOG}, {_checked(source)},
counts AS (SELECT topic, count(*) AS total, count_if(is_suspicious) AS suspicious FROM flagged GROUP BY topic)
SELECT c.topic, c.topic_name, CAST(c.topic_order AS INTEGER) AS topic_order,
  coalesce(n.total, 0) AS total, coalesce(n.suspicious, 0) AS suspicious, coalesce(n.suspicious, 0) = 0 AS is_clean
FROM catalog c LEFT JOIN counts n ON c.topic = n.topic"""


_RECENT = f"""SELECT topic, "partition", "offset", ingest_ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY ingest_ts DESC, "partition" DESC, "offset" DESC) AS pos
  FROM (SELECT DISTINCT * FROM ({_union(_MONITORED)}))
) WHERE pos <= 100"""
_EVERYTHING = "SELECT DISTINCT * FROM (" + _union(_MONITORED) + ")"

RECENT_TOPIC_SUMMARY_SQL = _summary(_RECENT)
TOPIC_SUMMARY_SQL = _summary(_EVERYTHING)

RECENT_OVERALL_SUMMARY_SQL = f"""SELECT count(*) AS topics, sum(total) AS total, sum(suspicious) AS suspicious
FROM ({RECENT_TOPIC_SUMMARY_SQL})"""
OVERALL_SUMMARY_SQL = f"""SELECT count(*) AS topics, sum(total) AS total, sum(suspicious) AS suspicious
FROM ({TOPIC_SUMMARY_SQL})"""

SUSPICION_RATES_SQL = f"""SELECT topic, total, suspicious,
  CASE WHEN total > 0 THEN CAST(round_even(100.0 * suspicious / total, 0) AS INTEGER) END AS rate_pct
FROM ({TOPIC_SUMMARY_SQL})"""

INSTALL_SUSPICION_RATE_SQL = f"""SELECT total, suspicious,
  CASE WHEN total > 0 THEN CAST(round_even(100.0 * suspicious / total, 0) AS INTEGER) END AS rate_pct
FROM ({RECENT_TOPIC_SUMMARY_SQL}) WHERE topic = 'system_install_logs'"""


ARRIVAL_LATENESS_SQL = f"""WITH {_checked("SELECT DISTINCT * FROM (" + _union(_ALL_TOPICS) + ")")},
events AS (
  SELECT topic, ingest_ts, CASE WHEN status = 'ok' AND ts_type = 'VARCHAR' THEN {_time("ts")} END AS event_time
  FROM checked
),
delays AS (SELECT topic, event_time, epoch_us(ingest_ts) - epoch_us(event_time) AS d FROM events)
SELECT topic, count(*) AS messages, count_if(event_time IS NULL) AS unreadable, count_if(d < 0) AS early,
  count_if(d >= 0 AND d <= 60000000) AS on_time, count_if(d > 60000000) AS late,
  count_if(d > 3600000000) AS very_late, max(d) / 1000000.0 AS max_delay_seconds
FROM delays GROUP BY topic"""

ALERTS_PER_DAY_SQL = f"""SELECT alert_topic, CAST(alert_time AS DATE) AS day, count(*) AS alerts FROM (
  SELECT 'geo_login' AS alert_topic, {_time('"timestamp"')} AS alert_time FROM ({GEO_VIOLATIONS_SQL})
  UNION ALL SELECT 'proc_login', start_time FROM ({BRUTE_FORCE_ALERTS_SQL})
  UNION ALL SELECT 'proc_exec', {_time('"timestamp"')} FROM ({PROCESS_ALERTS_SQL})
  UNION ALL SELECT 'rdp_priv', rdp_time FROM ({RDP_PRIVILEGE_PAIRS_SQL})
) GROUP BY ALL"""

TOP_ATTACKING_SOURCES_SQL = f"""WITH {_LOGINS},
failed AS (
  SELECT src_ip, "ComputerName" AS host, geo, {_time('"timestamp"')} AS t FROM decoded WHERE success = false
),
windows AS (SELECT src_ip, count(*) AS n FROM ({BRUTE_FORCE_ALERTS_SQL}) GROUP BY src_ip),
activity AS (
  SELECT src_ip, count(*) AS failed_logins, count(DISTINCT host) AS target_hosts, count(DISTINCT geo) AS countries,
    min(t) AS first_failure, max(t) AS last_failure
  FROM failed GROUP BY src_ip
)
SELECT row_number() OVER (ORDER BY a.failed_logins DESC, a.src_ip ASC NULLS FIRST) AS rank, a.src_ip,
  a.failed_logins, coalesce(w.n, 0) AS brute_force_windows, a.target_hosts, a.countries, a.first_failure,
  a.last_failure
FROM activity a LEFT JOIN windows w ON a.src_ip IS NOT DISTINCT FROM w.src_ip
ORDER BY rank LIMIT 20"""

HOST_ACTIVITY_SQL = f"""WITH {_LOGINS},
{_decoded("privileges_logs", PRIVILEGE_FIELDS, "privs")},
{_decoded("process_creation_logs", PROCESS_FIELDS, "procs")},
rdp AS (
  SELECT {_host_key('"ComputerName"')} AS host, {_time('"timestamp"')} AS rdp_time FROM decoded
  WHERE "EventCode" = '4624' AND "LogonType" = '10'
),
stacked AS (
  SELECT host, 1 AS rdp_logons, 0 AS privilege_events, 0 AS process_starts, 0 AS correlations,
    rdp_time AS first_rdp, rdp_time AS last_rdp FROM rdp
  UNION ALL SELECT {_host_key('"ComputerName"')}, 0, 1, 0, 0, NULL, NULL FROM privs
  UNION ALL SELECT {_host_key('"ComputerName"')}, 0, 0, 1, 0, NULL, NULL FROM procs
  UNION ALL SELECT "ComputerName", 0, 0, 0, 1, NULL, NULL FROM ({NORMALIZED_RDP_PRIVILEGE_PAIRS_SQL})
)
SELECT host, CAST(sum(rdp_logons) AS BIGINT) AS rdp_logons, CAST(sum(privilege_events) AS BIGINT) AS privilege_events,
  CAST(sum(process_starts) AS BIGINT) AS process_starts, CAST(sum(correlations) AS BIGINT) AS correlations,
  min(first_rdp) AS first_rdp, max(last_rdp) AS last_rdp
FROM stacked GROUP BY host"""
