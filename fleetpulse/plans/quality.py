"""Data-quality reports on the raw sensor topic and its decoded readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.model import POSITION_COLUMNS
from fleetpulse.operators.enrich import join_misses
from fleetpulse.operators.ranking import top_n
from fleetpulse.plans.inputs import TelemetryTables
from fleetpulse.sources.messages import valid_readings

MICROS_PER_SECOND = 1_000_000

# Sensor ranges (inclusive) used to flag implausible decoded values.
SENSOR_RANGES = {
    "car_id": (1_000_000, 9_999_999),
    "speed": (0, 200),
    "rpm": (0, 8000),
    "gear": (1, 7),
}

# Arrival-delay bands: name, lower bound (inclusive) and upper bound
# (exclusive) in seconds; None means unbounded.
DELAY_BANDS = [
    ("negative", None, 0),
    ("under_1s", 0, 1),
    ("1s_to_1min", 1, 60),
    ("1min_to_15min", 60, 900),
    ("15min_to_1h", 900, 3600),
    ("1h_to_1d", 3600, 86400),
    ("1d_or_more", 86400, None),
]


def delay_micros(later: str = "broker_time", earlier: str = "event_time") -> Column:
    return F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))


def decoded_field_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and out-of-range values per decoded field, in one pass."""
    r = TelemetryTables(spark, folder).readings()
    aggs = [F.count(F.lit(1)).alias("valid_messages")]
    checks = {"event_time": F.col("event_time") > F.col("broker_time")}
    for field, (lo, hi) in SENSOR_RANGES.items():
        checks[field] = (F.col(field) < lo) | (F.col(field) > hi)
    names = ["event_time", "car_id", "speed", "rpm", "gear"]
    for name in names:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__null_values"))
        aggs.append(F.count_if(checks[name]).alias(f"{name}__out_of_range"))
    wide = r.agg(*aggs)
    long = wide.select(
        "valid_messages",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("field"),
                        F.col(f"{n}__null_values").alias("null_values"),
                        F.col(f"{n}__out_of_range").alias("out_of_range"),
                    )
                    for n in names
                ]
            )
        ),
    )
    share = F.when(F.col("valid_messages") > 0, F.col("null_values") / F.col("valid_messages"))
    return long.select(
        "field",
        "valid_messages",
        "null_values",
        "out_of_range",
        F.coalesce(share, F.lit(0.0)).cast("double").alias("null_share"),
    )


def duplicate_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids on several valid messages: retries and redeliveries (one
    body) versus distinct readings that reuse an id (several bodies).

    Candidates are found by counting a 64-bit hash of the id, so the first
    shuffle moves eight bytes per message; hash collisions only add
    candidates, which the exact grouping by id then discards. Bodies are
    compared by their SHA-256 digest, so kilobyte bodies never enter a
    shuffle.
    """
    t = TelemetryTables(spark, folder)
    readings = valid_readings(
        t.messages("msg_value", *POSITION_COLUMNS), keep=(*POSITION_COLUMNS, "msg_value")
    ).select(
        "event_id",
        F.xxhash64("event_id").alias("id_hash"),
        F.sha2(F.col("msg_value"), 256).alias("body_digest"),
        *POSITION_COLUMNS,
    )
    shared = (
        readings.groupBy("id_hash")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("id_hash")
    )
    # Adaptive execution broadcasts the candidate hashes when they are few.
    candidates = readings.join(shared, "id_hash", "left_semi")
    return (
        candidates.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("topic_partition", "msg_offset").alias("distinct_positions"),
            F.count_distinct("body_digest").alias("distinct_bodies"),
            F.min("broker_time").alias("first_broker_time"),
            F.max("broker_time").alias("last_broker_time"),
        )
        .where(F.col("copies") >= 2)
    )


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Broker positions that landed more than once, and whether the copies agree."""
    messages = TelemetryTables(spark, folder).messages()
    position = ["topic_partition", "msg_offset"]
    repeated = (
        messages.groupBy(*position)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
    row = F.struct(*[F.col(c) for c in messages.columns])
    # Whole rows (bodies can be kilobytes) are compared only for the few
    # positions that repeat.
    return (
        messages.join(repeated.select(*position), position, "left_semi")
        .groupBy(*position)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(row).eqNullSafe(F.max(row)).alias("identical"),
        )
    )


def key_value_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages whose key does not name the car of the body."""
    t = TelemetryTables(spark, folder)
    readings = valid_readings(
        t.messages("msg_key", "msg_value", *POSITION_COLUMNS), keep=(*POSITION_COLUMNS, "msg_key")
    )
    key = F.col("msg_key").cast("string")
    return readings.where(~key.eqNullSafe(F.col("car_id").cast("string"))).select(
        "topic_partition", "msg_offset", "event_id", key.alias("msg_key"), "car_id"
    )


def arrival_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per arrival-delay band, with share and largest delay."""
    r = TelemetryTables(spark, folder).readings().where(F.col("event_time").isNotNull())
    d = delay_micros()
    aggs = [F.count(F.lit(1)).alias("total")]
    names = []
    for name, lo, hi in DELAY_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (d >= lo * MICROS_PER_SECOND)
        if hi is not None:
            cond = cond & (d < hi * MICROS_PER_SECOND)
        aggs.append(F.count_if(cond).alias(f"{name}__messages"))
        aggs.append(F.max(F.when(cond, d)).alias(f"{name}__max_delay"))
        names.append(name)
    wide = r.agg(*aggs)
    long = wide.select(
        "total",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("band"),
                        F.col(f"{n}__messages").alias("messages"),
                        F.col(f"{n}__max_delay").alias("max_delay"),
                    )
                    for n in names
                ]
            )
        ),
    )
    share = F.when(F.col("total") > 0, F.col("messages") / F.col("total")).otherwise(F.lit(0.0))
    return long.select(
        "band",
        "messages",
        share.cast("double").alias("share"),
        (F.col("max_delay") / F.lit(float(MICROS_PER_SECOND))).alias("max_delay_seconds"),
    )


def join_miss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings that enrichment drops, with the lookup that failed."""
    t = TelemetryTables(spark, folder)
    misses = join_misses(t.readings(), t.cars(), t.models(), t.colors())
    return misses.select("topic_partition", "msg_offset", "event_id", "car_id", "reason")


def late_arrivals_by_car(spark: SparkSession, folder: str) -> DataFrame:
    """Cars with readings that reached the broker over a minute late."""
    r = (
        TelemetryTables(spark, folder)
        .readings()
        .where(F.col("car_id").isNotNull() & F.col("event_time").isNotNull())
    )
    d = delay_micros()
    late = d > 60 * MICROS_PER_SECOND
    return (
        r.groupBy("car_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(late).alias("late_readings"),
            (F.max(d) / F.lit(float(MICROS_PER_SECOND))).alias("max_delay_seconds"),
        )
        .where(F.col("late_readings") > 0)
        .withColumn("late_share", (F.col("late_readings") / F.col("readings")).cast("double"))
    )


def busiest_message_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty message keys with most messages, and their share of all."""
    messages = TelemetryTables(spark, folder).messages("msg_key")
    total = messages.select(F.count(F.lit(1))).scalar()
    per_key = messages.groupBy(F.col("msg_key").cast("string").alias("msg_key")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    top = top_n(per_key, 20, [F.col("messages").desc(), F.col("msg_key").asc_nulls_last()])
    return top.select("rank", "msg_key", "messages", (F.col("messages") / total).cast("double").alias("share"))


def car_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, distinct events and time spans per reporting car."""
    r = TelemetryTables(spark, folder).readings().where(F.col("car_id").isNotNull())
    return r.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.min("broker_time").alias("first_broker_time"),
        F.max("broker_time").alias("last_broker_time"),
    )


# Jobs of this module, each (spark, folder) -> DataFrame.
JOBS = (
    "decoded_field_quality",
    "duplicate_event_ids",
    "redelivered_messages",
    "key_value_mismatch",
    "arrival_delay_profile",
    "join_miss_report",
    "late_arrivals_by_car",
    "busiest_message_keys",
    "car_activity_span",
)
