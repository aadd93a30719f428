"""The telemetry pipeline as batch jobs: decode, enrich, detect, count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions.rules import expected_gear as expected_gear_of
from fleetpulse.model import (
    DEFAULT_RULES,
    DEFAULT_WINDOW,
    POSITION_COLUMNS,
    READING_COLUMNS,
    READING_SCHEMA,
    AlertRules,
    WindowSpec,
)
from fleetpulse.operators.dedup import first_per_event
from fleetpulse.operators.detect import detect_alerts as detect
from fleetpulse.operators.enrich import enrich, enrich_from_snapshots
from fleetpulse.operators.windows import alert_metrics, top_windows
from fleetpulse.plans.inputs import TelemetryTables
from fleetpulse.session import work_dir
from fleetpulse.sources.messages import (
    encode_messages,
    parse_body,
    rejection_reason,
)

# Settings of the alternative alert profile: hourly windows every 5 minutes
# and stricter limits.
CUSTOM_RULES = AlertRules(max_speed=100, max_rpm=5500, kmh_per_gear=25.0)
CUSTOM_WINDOW = WindowSpec(length="60 minutes", slide="5 minutes")
TUMBLING_WINDOW = WindowSpec(length="15 minutes", slide="15 minutes")
# From when on the refreshed fleet snapshot is in force.
REFRESHED_FROM = "2026-03-04T00:00:00Z"


def decode_sensor_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw message with an event id, as a typed reading with its position."""
    return TelemetryTables(spark, folder).readings().select(*READING_COLUMNS, *POSITION_COLUMNS)


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot become a reading, with the reason and raw text."""
    only_id = T.StructType([READING_SCHEMA["event_id"]])
    parsed = messages.withColumn("_parsed", parse_body(F.col("msg_value"), only_id))
    return parsed.select(
        "topic_partition",
        "msg_offset",
        "broker_time",
        F.col("msg_key").cast("string").alias("msg_key"),
        F.col("msg_value").cast("string").alias("msg_value"),
        rejection_reason(F.col("msg_value"), F.col("_parsed")).alias("reason"),
    ).where(F.col("reason").isNotNull())


def quarantine_invalid_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every rejected message to its own quarantine sink and return it.

    Together with ``decode_sensor_messages`` it holds every raw row once.
    """
    rejected = invalid_messages(TelemetryTables(spark, folder).messages())
    sink = f"{work_dir(spark, 'quarantine')}/messages"
    rejected.write.mode("append").parquet(sink)
    return spark.read.parquet(sink)


def enrich_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings with driver, brand, model, color and expected gear."""
    return TelemetryTables(spark, folder).enriched()


def enrich_with_fleet_history(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings enriched from the fleet snapshot in force when they were taken."""
    t = TelemetryTables(spark, folder)
    before, after = (("cars", t.cars()), ("cars_refreshed", t.cars("cars_refreshed")))
    return enrich_from_snapshots(t.readings(), before, after, REFRESHED_FROM, t.models(), t.colors())


def encode_enriched_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched readings as keyed JSON messages for the enriched stream."""
    return encode_messages(TelemetryTables(spark, folder).enriched(), key="car_id")


def detect_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched readings that break at least one alert rule, repeats kept."""
    return TelemetryTables(spark, folder).alerts()


def expected_gear(spark: SparkSession, folder: str) -> DataFrame:
    """Expected gear of every valid reading and whether its gear matches."""
    readings = TelemetryTables(spark, folder).readings()
    eg = expected_gear_of("speed", DEFAULT_RULES.kmh_per_gear)
    return readings.select(
        "topic_partition",
        "msg_offset",
        "event_id",
        "speed",
        "gear",
        eg.alias("expected_gear"),
        (F.col("gear") == eg).alias("gear_matches"),
    )


def alert_metrics_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per 15-minute window sliding by a minute, by color family, with
    top speed, gear and rpm: the fleet's rolling alert picture."""
    return alert_metrics(TelemetryTables(spark, folder).alerts(), DEFAULT_WINDOW)


def alert_metrics_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """The same measures over 15-minute tumbling windows: each alert once."""
    return alert_metrics(TelemetryTables(spark, folder).alerts(), TUMBLING_WINDOW)


def alert_metrics_custom_limits(spark: SparkSession, folder: str) -> DataFrame:
    """The window measures with every setting changed (see ``CUSTOM_RULES``)."""
    alerts = TelemetryTables(spark, folder).alerts(CUSTOM_RULES)
    return alert_metrics(alerts, CUSTOM_WINDOW)


def peak_alert_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest sliding windows."""
    return top_windows(alert_metrics_batch(spark, folder), 10)


def dedup_alert_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Window measures counting each event id once (its first delivery)."""
    t = TelemetryTables(spark, folder)
    firsts = first_per_event(t.readings())
    alerts = detect(enrich(firsts, t.cars(), t.models(), t.colors()))
    return alert_metrics(alerts, DEFAULT_WINDOW)


def audit_alerts(alerts: DataFrame) -> DataFrame:
    """One row: alerts, those that meet no rule, and the seven measures over all of them.

    The rules are written out here once more, apart from the conditions that
    detection uses, so that a fault there shows.
    """
    rules = DEFAULT_RULES
    met = F.expr(
        f"speed > {rules.max_speed} or rpm > {rules.max_rpm} or gear <> expected_gear"
    )
    color = F.expr("lower(trim(color_name))")
    return alerts.agg(
        F.count("*").alias("alert_rows"),
        F.count_if(~F.coalesce(met, F.lit(False))).alias("alerts_meeting_no_rule"),
        F.count("*").alias("num_of_rows"),
        F.count_if(color == "black").alias("num_of_black"),
        F.count_if(color == "white").alias("num_of_white"),
        F.count_if(color.isin("gray", "grey", "silver")).alias("num_of_silver"),
        F.max("speed").alias("maximum_speed"),
        F.max("gear").alias("maximum_gear"),
        F.max("rpm").alias("maximum_rpm"),
    )


def reconcile_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that each stage really gives, and an audit of the alerts, as one row."""
    t = TelemetryTables(spark, folder)
    enriched = t.enriched()
    stages = (
        t.messages("topic_partition").agg(F.count("*").alias("raw_messages")),
        t.readings().agg(F.count("*").alias("valid_readings")),
        enriched.agg(F.count("*").alias("enriched_rows")),
        audit_alerts(detect(enriched)),
    )
    rows = stages[0]
    for stage in stages[1:]:  # each has one row; a column is null in all rows but its own
        rows = rows.unionByName(stage, allowMissingColumns=True)
    return rows.agg(*[F.max(name).alias(name) for name in rows.columns])


# Jobs of this module, each (spark, folder) -> DataFrame.
JOBS = (
    "decode_sensor_messages",
    "quarantine_invalid_messages",
    "enrich_readings",
    "enrich_with_fleet_history",
    "encode_enriched_messages",
    "detect_alerts",
    "expected_gear",
    "alert_metrics_batch",
    "alert_metrics_tumbling",
    "alert_metrics_custom_limits",
    "peak_alert_windows",
    "dedup_alert_metrics",
    "reconcile_stage_counts",
)
