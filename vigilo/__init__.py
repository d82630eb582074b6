"""Security-event analytics on Spark.

Decodes login, process and privilege events landed from a message bus, runs
rule-based detections (logins from disallowed countries, brute-force bursts,
suspicious process launches tagged with ATT&CK techniques, remote-desktop
logons followed by privilege assignment) on tables and live streams, and
computes monitoring views over the topics.
"""

__version__ = "0.1.0"
