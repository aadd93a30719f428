"""Alert and fleet reports over the enriched readings and their alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.colors import color_family
from fleetpulse.functions.rules import (
    alert_condition,
    expected_gear,
    gear_rule,
    rpm_rule,
    rules_met,
    speed_rule,
)
from fleetpulse.operators.detect import detect_alerts
from fleetpulse.operators.enrich import fleet_matches
from fleetpulse.session import join_dimension
from fleetpulse.functions.timebuckets import floor_time, interval_micros, utc_date
from fleetpulse.operators.notifications import notifications
from fleetpulse.operators.ranking import dense_rank_desc, top_n
from fleetpulse.operators.sessions import mergeable
from fleetpulse.plans.inputs import TelemetryTables

HOUR = interval_micros("1 hour")
SILENCE = "15 minutes"


def _is_alert():
    return F.coalesce(alert_condition(), F.lit(False))


def _share(part: str, whole: str):
    return (F.col(part) / F.col(whole)).cast("double")


def alert_rule_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """How often each rule fires among all alerts, and how many break several."""
    alerts = TelemetryTables(spark, folder).alerts()
    return alerts.agg(
        F.count(F.lit(1)).alias("alert_rows"),
        F.count_if(speed_rule()).alias("speed_rule"),
        F.count_if(gear_rule()).alias("gear_rule"),
        F.count_if(rpm_rule()).alias("rpm_rule"),
        F.count_if(rules_met() >= 2).alias("several_rules"),
    )


def alerts_per_car(spark: SparkSession, folder: str) -> DataFrame:
    """Each car's alerts: count, per rule, top speed, first and last alert time."""
    t = TelemetryTables(spark, folder)
    per_car = detect_alerts(t.judged_readings()).groupBy("car_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(speed_rule()).alias("speed_alerts"),
        F.count_if(gear_rule()).alias("gear_alerts"),
        F.count_if(rpm_rule()).alias("rpm_alerts"),
        F.max("speed").alias("maximum_speed"),
        F.min("event_time").alias("first_alert_time"),
        F.max("event_time").alias("last_alert_time"),
    )
    return t.of_registered_cars(per_car, "alerts", "speed_alerts", "gear_alerts", "rpm_alerts").drop("driver_id")


def alert_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts worth a message to someone: one per car, then silence about it for 15 minutes."""
    t = TelemetryTables(spark, folder)
    found = notifications(
        detect_alerts(t.judged_readings()),
        "car_id",
        "event_time",
        SILENCE,
        [
            mergeable("count", "event_time", "alerts"),
            mergeable("count_if", speed_rule(), "speed_alerts"),
            mergeable("count_if", gear_rule(), "gear_alerts"),
            mergeable("count_if", rpm_rule(), "rpm_alerts"),
            mergeable("max", "speed", "maximum_speed"),
        ],
    )
    counts = ("alerts", "speed_alerts", "gear_alerts", "rpm_alerts")
    found = t.of_registered_cars(found, *counts)
    return found.select("car_id", "notified_at", "driver_id", *counts, "maximum_speed")


def alerts_per_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers ranked by alerts (dense rank, ties share a rank)."""
    alerts = TelemetryTables(spark, folder).alerts().where(F.col("driver_id").isNotNull())
    per_driver = alerts.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("car_id").alias("cars"),
        F.max("speed").alias("maximum_speed"),
    )
    return dense_rank_desc(per_driver, "alerts", "alert_rank").select(
        "driver_id", "alerts", "cars", "maximum_speed", "alert_rank"
    )


def alerts_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, alerts and alert share per brand and model as stored."""
    enriched = TelemetryTables(spark, folder).enriched()
    return (
        enriched.groupBy("brand_name", "model_name")
        .agg(F.count(F.lit(1)).alias("readings"), F.count_if(_is_alert()).alias("alerts"))
        .withColumn("alert_share", _share("alerts", "readings"))
    )


def alerts_by_color_family(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, alerts and alert share per color family (black, white, silver, other)."""
    enriched = TelemetryTables(spark, folder).enriched()
    return (
        enriched.groupBy(color_family("color_name").alias("color_family"))
        .agg(F.count(F.lit(1)).alias("readings"), F.count_if(_is_alert()).alias("alerts"))
        .withColumn("alert_share", _share("alerts", "readings"))
    )


def top_speeding_cars(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cars with most readings over the speed limit."""
    t = TelemetryTables(spark, folder)
    per_car = (
        t.judged_readings()
        .groupBy("car_id")
        .agg(
            F.count_if(speed_rule()).alias("speeding_readings"),
            F.max("speed").alias("maximum_speed"),
        )
        .where(F.col("speeding_readings") > 0)
    )
    per_car = t.of_registered_cars(per_car, "speeding_readings")
    return top_n(per_car, 10, [F.col("speeding_readings").desc(), F.col("car_id").asc()]).select(
        "rank", "car_id", "speeding_readings", "maximum_speed"
    )


def gear_mismatch_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched readings per (expected gear, actual gear) pair: how the gear rule fires."""
    enriched = TelemetryTables(spark, folder).enriched()
    return (
        enriched.where(F.col("gear").isNotNull() & F.col("expected_gear").isNotNull())
        .groupBy("expected_gear", "gear")
        .agg(F.count(F.lit(1)).alias("readings"))
        .withColumn("is_match", F.col("expected_gear") == F.col("gear"))
    )


def hourly_alert_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched readings, alerts and alert share per UTC hour of event time."""
    enriched = TelemetryTables(spark, folder).enriched().where(F.col("event_time").isNotNull())
    return (
        enriched.groupBy(floor_time("event_time", HOUR).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("readings"), F.count_if(_is_alert()).alias("alerts"))
        .withColumn("alert_share", _share("alerts", "readings"))
    )


def daily_fleet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: readings, reporting cars, enriched rows, alerts, alerting cars."""
    t = TelemetryTables(spark, folder)
    readings = (
        t.readings()
        .where(F.col("event_time").isNotNull())
        .withColumn("expected_gear", expected_gear("speed"))
    )
    # One pass: each reading is weighted by the enriched rows it becomes.
    weighted = join_dimension(
        readings, fleet_matches(t.cars(), t.models(), t.colors()), "car_id", "left"
    )
    matches = F.coalesce(F.col("matches"), F.lit(0))
    alert = _is_alert() & (matches > 0)
    return weighted.groupBy(utc_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("valid_readings"),
        F.count_distinct("car_id").alias("cars_reporting"),
        F.sum(matches).cast("long").alias("enriched_rows"),
        F.sum(F.when(alert, matches).otherwise(0)).cast("long").alias("alerts"),
        F.count_distinct(F.when(alert, F.col("car_id"))).alias("cars_alerting"),
    )


def rpm_by_gear_and_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Average and top rpm per gear and 10 km/h speed band."""
    enriched = (
        TelemetryTables(spark, folder)
        .enriched()
        .where(F.col("gear").isNotNull() & F.col("speed").isNotNull() & F.col("rpm").isNotNull())
    )
    band = (F.col("speed") - F.pmod(F.col("speed"), F.lit(10))).cast("int")
    return enriched.groupBy("gear", band.alias("speed_band")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("rpm").alias("avg_rpm"),
        F.max("rpm").alias("maximum_rpm"),
    )


def per_car_alert_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per car and UTC hour: alerts, speeding alerts, top speed and rpm."""
    t = TelemetryTables(spark, folder)
    alerts = detect_alerts(t.judged_readings()).where(F.col("event_time").isNotNull())
    start = floor_time("event_time", HOUR)
    per_car = (
        alerts.groupBy("car_id", start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.count_if(speed_rule()).alias("speed_alerts"),
            F.max("speed").alias("maximum_speed"),
            F.max("rpm").alias("maximum_rpm"),
        )
        .select(
            "car_id",
            "window_start",
            F.timestamp_micros(F.unix_micros("window_start") + F.lit(HOUR)).alias("window_end"),
            "alerts",
            "speed_alerts",
            "maximum_speed",
            "maximum_rpm",
        )
    )
    return t.of_registered_cars(per_car, "alerts", "speed_alerts").drop("driver_id")


# Jobs of this module, each (spark, folder) -> DataFrame.
JOBS = (
    "alert_rule_breakdown",
    "alerts_per_car",
    "alert_notifications",
    "alerts_per_driver",
    "alerts_by_model",
    "alerts_by_color_family",
    "top_speeding_cars",
    "gear_mismatch_matrix",
    "hourly_alert_rate",
    "daily_fleet_summary",
    "rpm_by_gear_and_speed",
    "per_car_alert_windows",
)
