"""Sketch-based summaries: mergeable sketches keep every step a partial
aggregation, so hot cars and busy windows never gather in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.timebuckets import floor_time
from fleetpulse.model import DEFAULT_WINDOW
from fleetpulse.operators.windows import pane_micros, windows_of
from fleetpulse.operators.detect import detect_alerts
from fleetpulse.plans.inputs import TelemetryTables
from fleetpulse.session import materialize

# HyperLogLog precision: 2^12 registers, about 1.6% standard error.
HLL_LG_K = 12
# Relative rank error of percentile_approx is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Share of all alerts that makes a car a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_cars_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per sliding window: exact alerts and estimated distinct alerting cars.

    Alerts are reduced to one HyperLogLog sketch per minute pane; the
    fifteen panes of a window are merged with ``hll_union_agg``.
    """
    alerts = TelemetryTables(spark, folder).alerts().where(F.col("event_time").isNotNull())
    panes = alerts.groupBy(
        floor_time("event_time", pane_micros(DEFAULT_WINDOW)).alias("pane_start")
    ).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.hll_sketch_agg("car_id", HLL_LG_K).alias("cars_sketch"),
    )
    return (
        panes.groupBy(windows_of("pane_start", DEFAULT_WINDOW).alias("window"))
        .agg(F.sum("alerts").alias("alerts"), F.hll_union_agg("cars_sketch").alias("cars_sketch"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "alerts",
            F.hll_sketch_estimate("cars_sketch").cast("double").alias("approx_cars"),
        )
    )


def approx_speed_quantiles_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile speed per brand and model."""
    enriched = TelemetryTables(spark, folder).enriched().where(F.col("speed").isNotNull())
    q = F.percentile_approx("speed", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        enriched.groupBy("brand_name", "model_name")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select(
            "brand_name",
            "model_name",
            "readings",
            F.col("q")[0].cast("int").alias("approx_median_speed"),
            F.col("q")[1].cast("int").alias("approx_p95_speed"),
        )
    )


def approx_top_alert_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Cars holding at least one percent of all alerts.

    Alert counts per car are a partial aggregation (one row per car and
    task before the shuffle), so the counts are exact at the cost of a
    sketch; the total is summed from the same per-car table.
    """
    t = TelemetryTables(spark, folder)
    per_car = detect_alerts(t.judged_readings()).groupBy("car_id").agg(
        F.count(F.lit(1)).cast("double").alias("approx_alerts")
    )
    # Computed once; the total is the sum of the counts per car.
    per_car = materialize(t.of_registered_cars(per_car, "approx_alerts").drop("driver_id"))
    total = per_car.select(F.sum("approx_alerts")).scalar()
    return per_car.where(
        F.col("car_id").isNotNull() & (F.col("approx_alerts") >= F.lit(HEAVY_HITTER_SHARE) * total)
    )


# Jobs of this module, each (spark, folder) -> DataFrame.
JOBS = (
    "approx_distinct_cars_per_window",
    "approx_speed_quantiles_by_model",
    "approx_top_alert_cars",
)
