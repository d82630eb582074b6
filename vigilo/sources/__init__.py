"""Topic readers: landed tables, file streams and Kafka."""

from vigilo.sources.topics import (
    EnvelopeSchemaError,
    check_envelope,
    kafka_source_options,
    read_kafka,
    read_topic,
    read_topic_stream,
    read_topics,
    read_topics_stream,
    topic_path,
)

__all__ = [
    "EnvelopeSchemaError",
    "check_envelope",
    "kafka_source_options",
    "read_kafka",
    "read_topic",
    "read_topic_stream",
    "read_topics",
    "read_topics_stream",
    "topic_path",
]
