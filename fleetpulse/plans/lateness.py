"""The streaming counter's view of the alerts, computed over landed data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.model import DEFAULT_WINDOW, WindowSpec
from fleetpulse.operators.lateness import (
    broker_minute,
    delay_sweep,
    dropped_pairs,
    judged_windows,
    kept_metrics,
    late_keyed_counts,
    loss_by_window,
    update_log,
)
from fleetpulse.plans.inputs import TelemetryTables

log = logging.getLogger(__name__)

TUMBLING_WINDOW = WindowSpec(length="15 minutes", slide="15 minutes")


def _alerts(spark: SparkSession, folder: str) -> DataFrame:
    return TelemetryTables(spark, folder).alerts(keep=("broker_time",))


def stream_late_alert_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Window measures an update-mode counter ends with when the topic is
    consumed one broker-time minute per micro-batch under a one-minute
    watermark; late alerts are dropped per window. The number of dropped
    alert-window pairs is logged (it is read from the small pane table)."""
    judged = judged_windows(_alerts(spark, folder), broker_minute(), DEFAULT_WINDOW)
    watermark_drops(judged)
    return kept_metrics(judged)


def watermark_drops(judged: DataFrame) -> int:
    """Report the alert-window pairs the watermark drops, and return their number."""
    dropped = int(dropped_pairs(judged).first()["dropped_alert_windows"])
    log.info("watermark dropped %d alert-window pairs", dropped)
    return dropped


def stream_update_log(spark: SparkSession, folder: str) -> DataFrame:
    """The window updates the counter emits, batch by batch."""
    return update_log(_alerts(spark, folder), broker_minute(), DEFAULT_WINDOW)


def watermark_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per window: complete batch count, what the stream keeps, and the loss."""
    return loss_by_window(_alerts(spark, folder), broker_minute(), DEFAULT_WINDOW)


def stream_per_car_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per car and 15-minute tumbling window: alerts a streaming counter keeps."""
    return late_keyed_counts(_alerts(spark, folder), broker_minute(), TUMBLING_WINDOW, "car_id")


# Candidate watermark delays compared by ``watermark_delay_sweep``.
CANDIDATE_DELAYS = ["1 minute", "2 minutes", "5 minutes", "15 minutes", "1 hour"]


def watermark_delay_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """For each candidate watermark delay: the alert-window pairs a streaming
    counter fed one broker minute per batch would drop, and how many windows
    would end short. Picks a delay from the data rather than by guess."""
    return delay_sweep(_alerts(spark, folder), broker_minute(), CANDIDATE_DELAYS, DEFAULT_WINDOW)


# Jobs of this module, each (spark, folder) -> DataFrame.
JOBS = (
    "stream_late_alert_metrics",
    "stream_update_log",
    "watermark_loss_report",
    "stream_per_car_alert_counts",
    "watermark_delay_sweep",
)
