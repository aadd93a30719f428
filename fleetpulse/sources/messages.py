"""Decoding and encoding of keyed JSON messages.

A raw message carries a car id as its key and one flat JSON object as its
value. Decoding parses the value once with ``from_json`` in permissive mode:
a field that is missing, null, mistyped or out of range becomes null while
the other fields stay, and a message whose body is not a JSON object, or
has no ``event_id``, is rejected. Times without an offset are read as UTC,
independently of the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.model import POSITION_COLUMNS, READING_SCHEMA

# from_json options: times without offset are UTC; bad fields become null.
# The pattern matches the producer's form (optional fraction, numeric offset
# or Z) directly; other ISO-8601 forms (a space for 'T', no offset) go
# through Spark's general timestamp parser. Without an explicit pattern every
# six-digit fraction would first fail the default pattern and then fall back,
# which costs about a third of the decoding time.
JSON_READ_OPTIONS = {
    "timeZone": "UTC",
    "mode": "PERMISSIVE",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "enableDateTimeParsingFallback": "true",
    "allowSingleQuotes": "false",
}

# to_json options for published messages: UTC, cut to the millisecond.
JSON_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}

# Rejection reasons for messages that cannot become a reading.
REASON_NULL_VALUE = "null_value"
REASON_NOT_OBJECT = "not_object"
REASON_MISSING_EVENT_ID = "missing_event_id"


# An event time is a whole date-time, with seconds and perhaps a fraction and an offset, or a whole
# number of seconds. Spark's parser alone would also take a time of today, a year or a region's name.
WHOLE_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?$"
OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)$"
SECONDS = r'"event_time"\s*:\s*-?\d{1,11}\s*[,}]'
NUMERIC_ID = r'"event_id"\s*:\s*(-?\d[\d.eE+-]*)'


def parse_body(value: Column, schema: T.StructType = READING_SCHEMA) -> Column:
    """Struct (body, end) parsed from a binary or text JSON body.

    The parser stops at the end of the first value. So the text is parsed as
    one field of an object with a second field behind it: ``end`` is only 1 if
    nothing breaks off or follows the value; see ``is_complete``.
    """
    whole = T.StructType([T.StructField("body", schema), T.StructField("end", T.IntegerType())])
    text = F.concat(F.lit('{"body":'), value.cast("string"), F.lit(',"end":1}'))
    return F.from_json(text, whole, JSON_READ_OPTIONS)


def is_complete(value: Column, end: Column) -> Column:
    """Whether a body is one complete JSON value, given ``end`` of :func:`parse_body`.

    A text like ``{...},"x":1`` would pass as further fields of the object around it, but not
    as one element of an array. Only a text with a closing brace before its end can be one.
    """
    text = value.cast("string")
    flat = text.startswith("{") & (F.locate("}", text) == F.octet_length(text))
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce((end == 1) & (flat | single), F.lit(False))


def _event_time(stated: Column, text: Column) -> Column:
    """The time that the field ``stated`` of the body ``text`` names; null if it is none.

    The producer's own form needs no pattern; other forms are rare.
    """
    usual = (F.substring(stated, 11, 1) == "T") & (F.octet_length(stated) >= 20)
    usual &= stated.endswith("+00:00") & (F.octet_length(stated) >= 25) | stated.endswith("Z")
    with_offset = F.when(stated.rlike(OFFSET), stated).otherwise(F.concat(stated, F.lit("Z")))
    return (
        F.when(usual, stated.try_cast("timestamp"))
        .when(stated.rlike(WHOLE_TIME), with_offset.try_cast("timestamp"))
        .when(text.rlike(SECONDS), F.timestamp_seconds(stated.try_cast("long")))
    )


def _event_id(stated: Column, text: Column) -> Column:
    """An id as the body ``text`` has it: the parser turns the number 12.50 into 12.5."""
    written = F.regexp_extract(text, NUMERIC_ID, 1)
    return F.when(stated.rlike(r"^-?\d+[.eE]") & (written != ""), written).otherwise(stated)


def decode_messages(
    messages: DataFrame,
    schema: T.StructType = READING_SCHEMA,
    value_col: str = "msg_value",
    keep: Sequence[str] = POSITION_COLUMNS,
) -> DataFrame:
    """Parse every message into the fields of ``schema`` plus ``keep`` columns.

    Rows are not filtered; see ``valid_readings``. The body is parsed once
    (the struct is built by a single ``from_json`` and then flattened).
    """
    keep = [c for c in keep if c in messages.columns]
    value = F.col(value_col)
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name == "event_time" else f.dataType) for f in schema])
    parsed = messages.select(F.inline(F.array(parse_body(value, as_text))), value.cast("string").alias("text"), *keep)
    # A generator's result is computed once, however many later filters and columns use it.
    body, text = F.col("body"), F.col("text")
    stated = {
        "complete": is_complete(text, F.col("end")),
        "event_time": _event_time(body["event_time"], text),
        "event_id": _event_id(body["event_id"], text),
    }
    parsed = parsed.select("body", F.inline(F.array(F.struct(*[x.alias(f"_{name}") for name, x in stated.items()]))), *keep)
    fields = {name: F.col(f"_{name}") if name in stated else body[name] for name in schema.names}
    fields = [F.when(F.col("_complete"), field).alias(name) for name, field in fields.items()]
    return parsed.select(*fields, *keep)


def valid_readings(
    messages: DataFrame,
    schema: T.StructType = READING_SCHEMA,
    value_col: str = "msg_value",
    keep: Sequence[str] = POSITION_COLUMNS,
) -> DataFrame:
    """Decoded readings of the messages that carry an ``event_id``.

    Retries, redeliveries and readings that share an id all stay.
    """
    return decode_messages(messages, schema, value_col, keep).where(
        F.col("event_id").isNotNull()
    )


def rejection_reason(value: Column, parsed: Column) -> Column:
    """Why a message cannot become a reading; null when it can.

    ``parsed`` is the result of ``parse_body`` for the same value, so the
    accepted and rejected rows split the input exactly. 'null_value' for a null
    body, 'not_object' when the text is not one complete JSON object (plain
    text, truncated JSON, two objects, arrays, scalars, empty text) and
    'missing_event_id' for an object without a non-null ``event_id``.
    """
    complete = is_complete(value, parsed["end"])
    no_object = ~complete | F.json_object_keys(value.cast("string")).isNull()
    return (
        F.when(value.isNull(), F.lit(REASON_NULL_VALUE))
        .when(complete & parsed["body"]["event_id"].isNotNull(), F.lit(None).cast("string"))
        .when(no_object, F.lit(REASON_NOT_OBJECT))
        .otherwise(F.lit(REASON_MISSING_EVENT_ID))
    )


def encode_messages(
    df: DataFrame, key: str = "car_id", timestamp_format: str | None = None
) -> DataFrame:
    """Keyed JSON messages: ``msg_key`` is the key as text, ``msg_value`` one
    JSON object of every column (null fields left out, times in UTC, by
    default cut to the millisecond)."""
    options = dict(JSON_WRITE_OPTIONS)
    if timestamp_format:
        options["timestampFormat"] = timestamp_format
    return df.select(
        F.col(key).cast("string").alias("msg_key"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), options).alias("msg_value"),
    )
