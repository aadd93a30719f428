"""Schemas and default parameters shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# One sensor reading as carried in the JSON body of a raw message.
READING_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("car_id", T.LongType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("rpm", T.IntegerType()),
        T.StructField("gear", T.IntegerType()),
    ]
)

READING_COLUMNS = [f.name for f in READING_SCHEMA.fields]

# A reading after the dimension lookups; also the shape of an alert.
ENRICHED_SCHEMA = T.StructType(
    READING_SCHEMA.fields
    + [
        T.StructField("driver_id", T.LongType()),
        T.StructField("brand_name", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("color_name", T.StringType()),
        T.StructField("expected_gear", T.IntegerType()),
    ]
)

ENRICHED_COLUMNS = [f.name for f in ENRICHED_SCHEMA.fields]

# Broker metadata kept next to a decoded reading.
POSITION_COLUMNS = ["topic_partition", "msg_offset", "broker_time"]

# The landing table of a message topic, as delivered by the broker.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
    ]
)

# Window measures, in output order.
METRIC_COLUMNS = [
    "window_start",
    "window_end",
    "num_of_rows",
    "num_of_black",
    "num_of_white",
    "num_of_silver",
    "maximum_speed",
    "maximum_gear",
    "maximum_rpm",
]


@dataclass(frozen=True)
class AlertRules:
    """Thresholds of the three alert rules. Limits are strict (``>``)."""

    max_speed: int = 120
    max_rpm: int = 6000
    kmh_per_gear: float = 30.0


@dataclass(frozen=True)
class WindowSpec:
    """Event-time window of the alert counter, aligned to the UTC epoch."""

    length: str = "15 minutes"
    slide: str = "1 minute"
    watermark: str = "1 minute"


DEFAULT_RULES = AlertRules()
DEFAULT_WINDOW = WindowSpec()
