"""Writers: idempotent message tables and streaming alert sinks."""

from vigilo.sinks.streams import kafka_sink_options, write_alerts, write_kafka, write_stream

__all__ = [
    "kafka_sink_options",
    "write_alerts",
    "write_kafka",
    "write_stream",
]
