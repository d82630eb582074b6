"""Event-time parsing.

Event times arrive as ISO text: ``yyyy-MM-dd``, ``T`` or one space,
``HH:mm:ss``, an optional fraction of 1 to 6 digits and an optional ``Z`` or
``+hh:mm``/``-hh:mm`` offset. Text without an offset is UTC. Anything else,
including dates or times that do not exist, gives null rather than an error,
so one bad record never fails a job.

The text is checked with a regular expression and then cast with an explicit
zone, so the result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shape of event-time text.
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def parse_event_time(text: Column | str) -> Column:
    """Parse ISO event-time text to a UTC ``TIMESTAMP``; null when unreadable."""
    t = F.col(text) if isinstance(text, str) else text
    iso = F.translate(t, " ", "T")
    zoned = F.when(t.rlike(_ZONE_SUFFIX), iso).otherwise(F.concat(iso, F.lit("Z")))
    return F.when(t.rlike(ISO_TIME_PATTERN), zoned.try_cast("timestamp"))
