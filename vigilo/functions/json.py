"""Column expressions that read message bodies.

A body is raw bytes that should hold UTF-8 JSON. Two readings are offered:

* ``parse_object_array`` parses a body into a declared struct, the way detection
  rules read events. A repeated key keeps its last value; any body that is
  not exactly one JSON object gives null.
* ``with_body_json`` parses a body into a ``VARIANT`` for the monitor and the
  quality checks. Here a repeated key makes the body invalid.

Spark's JSON readers accept text after the first value (``{"a":1} x``), so
both readings parse the body wrapped as ``[body]`` and also require that the
body closes inside ``{"k": body}``. Text after the value then fails one of
the two: the array wrapper accepts only a ``]`` after the value, and the
object wrapper rejects exactly that. Everything stays a JVM expression, so
decoding runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Jackson options that make from_json accept only standard JSON.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# JSON white space, then the opening brace of an object.
_OBJECT_START = r"^[ \t\n\r]*\{"

# Message status labels, from the first check a body fails.
STATUS_NULL_BODY = "null_body"
STATUS_BAD_UTF8 = "bad_utf8"
STATUS_NOT_JSON = "not_json"
STATUS_NOT_OBJECT = "not_object"
STATUS_OK = "ok"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def body_text(value: Column | str) -> Column:
    """The body bytes as a string, without validation."""
    return _col(value).cast("string")


def lossy_text(value: Column | str) -> Column:
    """The body as text with each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(body_text(value))


def _closes_as_one_value(text: Column) -> Column:
    """True unless a ``]`` right after the first JSON value would pass the array wrapper.

    Most bodies contain no ``]`` at all, which settles it without a second parse.
    """
    wrapped = F.concat(F.lit('{"k":'), text, F.lit("}"))
    return (F.instr(text, "]") == 0) | F.json_object_keys(wrapped).isNotNull()


def object_text_ok(value: Column | str) -> Column:
    """Checks on the body text that need no parse: valid UTF-8 and an opening brace.

    Null for a null body.
    """
    text = body_text(value)
    return F.is_valid_utf8(text) & text.rlike(_OBJECT_START)


def parse_object_array(value: Column | str, schema: T.StructType) -> Column:
    """The body parsed as ``[body]`` into an array of ``schema`` structs (strict JSON)."""
    text = body_text(value)
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), STRICT_JSON_OPTIONS)


def object_parse_ok(value: Column | str, parsed: Column) -> Column:
    """True when ``parsed`` (from ``parse_object_array``) holds exactly the body as one object."""
    return object_text_ok(value) & (F.size(parsed) == 1) & _closes_as_one_value(body_text(value))


def _wrapped_variant(value: Column | str) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), body_text(value), F.lit("]")))


BODY_COLUMNS = ("_utf8", "_json", "_is_json", "_is_object")


def with_body_json(df: DataFrame, value: str = "value", parse_when: Column | None = None) -> DataFrame:
    """Add the body's JSON reading, parsed once per row.

    * ``_utf8``: the bytes are valid UTF-8 (null for a null body),
    * ``_is_json``: the body is valid UTF-8 holding exactly one JSON value
      with no object repeating a key (false for a null body),
    * ``_is_object``: ``_is_json`` and the value is an object,
    * ``_json``: that value as a VARIANT when ``_is_json``, else null.

    The parse runs inside a generator, so the checks built on its result
    reference one parsed value instead of each repeating the parse. With
    ``parse_when``, only rows meeting it are parsed; the other rows read as
    not JSON, so callers use it only where those rows cannot matter.
    """
    text = body_text(value)
    wrapped_value = _wrapped_variant(value)
    if parse_when is not None:
        wrapped_value = F.when(parse_when, wrapped_value)
    parsed = F.array(F.struct(F.is_valid_utf8(text).alias("_utf8"), wrapped_value.alias("_wrapped")))
    staged = df.select("*", F.inline_outer(parsed))
    wrapped = F.col("_wrapped")
    ok = (
        F.col("_utf8")
        & F.try_variant_get(wrapped, "$[0]", "variant").isNotNull()
        & F.try_variant_get(wrapped, "$[1]", "variant").isNull()
        & _closes_as_one_value(text)
    )
    staged = staged.withColumn("_is_json", F.coalesce(ok, F.lit(False)))
    staged = staged.withColumn("_is_object", F.col("_is_json") & text.rlike(_OBJECT_START))
    staged = staged.withColumn("_json", F.when(F.col("_is_json"), F.try_variant_get(wrapped, "$[0]", "variant")))
    return staged.drop("_wrapped")


def status_of(value: Column | str = "value") -> Column:
    """Why a body is or is not a usable JSON object, from ``with_body_json`` columns.

    ``null_body``, ``bad_utf8``, ``not_json`` (not one JSON value, or an
    object repeating a key), ``not_object`` (valid JSON of another type) or ``ok``.
    """
    return (
        F.when(_col(value).isNull(), F.lit(STATUS_NULL_BODY))
        .when(~F.col("_utf8"), F.lit(STATUS_BAD_UTF8))
        .when(~F.col("_is_json"), F.lit(STATUS_NOT_JSON))
        .when(~F.col("_is_object"), F.lit(STATUS_NOT_OBJECT))
        .otherwise(F.lit(STATUS_OK))
    )


def member_string(field: str) -> Column:
    """A top-level member of an object body when it is a JSON string, from ``with_body_json`` columns."""
    payload = F.when(F.col("_is_object"), F.col("_json"))
    path = "$['" + field.replace("'", "\\'") + "']"
    member = F.try_variant_get(payload, path, "variant")
    is_string = F.schema_of_variant(member) == F.lit("STRING")
    return F.when(is_string, F.try_variant_get(member, "$", "string"))
