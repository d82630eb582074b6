"""Column expressions shared by the operators: body decoding and time parsing."""

from vigilo.functions.json import (
    BODY_COLUMNS,
    STATUS_BAD_UTF8,
    STATUS_NOT_JSON,
    STATUS_NOT_OBJECT,
    STATUS_NULL_BODY,
    STATUS_OK,
    body_text,
    lossy_text,
    member_string,
    status_of,
    with_body_json,
)
from vigilo.functions.time import ISO_TIME_PATTERN, parse_event_time

__all__ = [
    "BODY_COLUMNS",
    "ISO_TIME_PATTERN",
    "STATUS_BAD_UTF8",
    "STATUS_NOT_JSON",
    "STATUS_NOT_OBJECT",
    "STATUS_NULL_BODY",
    "STATUS_OK",
    "body_text",
    "lossy_text",
    "member_string",
    "parse_event_time",
    "status_of",
    "with_body_json",
]
