"""Sliding-window alert measures.

The seven measures (alert count, black/white/silver counts and the maxima of
speed, gear and rpm) all merge: counts add and maxima take the max. Batch
jobs therefore aggregate alerts into panes of ``gcd(length, slide)`` first
and only then expand each pane into its windows (Li et al., "No Pane, No
Gain", SIGMOD Record 2005). The expensive step, the shuffle of the alert
rows, becomes a partial aggregation to one row per pane, and the
fifteen-fold window fan-out runs on the few pane rows instead of on every
alert. Streaming jobs use the one-step form, which Spark's state store
supports in update mode.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.colors import SILVER_NAMES, normalize_color
from fleetpulse.functions.timebuckets import floor_time, interval_micros
from fleetpulse.model import DEFAULT_WINDOW, METRIC_COLUMNS, WindowSpec


def alert_measures() -> list[Column]:
    """The seven measures over raw alert rows."""
    color = normalize_color("color_name")
    return [
        F.count(F.lit(1)).alias("num_of_rows"),
        F.count_if(color == "black").alias("num_of_black"),
        F.count_if(color == "white").alias("num_of_white"),
        F.count_if(color.isin(*SILVER_NAMES)).alias("num_of_silver"),
        F.max("speed").alias("maximum_speed"),
        F.max("gear").alias("maximum_gear"),
        F.max("rpm").alias("maximum_rpm"),
    ]


def merge_measures() -> list[Column]:
    """The seven measures over rows that already hold partial measures."""
    return [
        F.sum("num_of_rows").alias("num_of_rows"),
        F.sum("num_of_black").alias("num_of_black"),
        F.sum("num_of_white").alias("num_of_white"),
        F.sum("num_of_silver").alias("num_of_silver"),
        F.max("maximum_speed").alias("maximum_speed"),
        F.max("maximum_gear").alias("maximum_gear"),
        F.max("maximum_rpm").alias("maximum_rpm"),
    ]


def pane_micros(spec: WindowSpec) -> int:
    return gcd(interval_micros(spec.length), interval_micros(spec.slide))


def alert_panes(alerts: DataFrame, spec: WindowSpec = DEFAULT_WINDOW, *keys: str) -> DataFrame:
    """Partial measures per pane (and per extra ``keys``); null times are dropped."""
    return (
        alerts.where(F.col("event_time").isNotNull())
        .groupBy(*keys, floor_time("event_time", pane_micros(spec)).alias("pane_start"))
        .agg(*alert_measures())
    )


def windows_of(pane_start: str, spec: WindowSpec) -> Column:
    """Every window (epoch-aligned, half-open) that holds the pane starting at
    ``pane_start``; since panes divide both length and slide, a window that
    holds the pane's first instant holds all of it."""
    return F.window(pane_start, spec.length, spec.slide)


def alert_metrics(alerts: DataFrame, spec: WindowSpec = DEFAULT_WINDOW) -> DataFrame:
    """One row per window holding at least one alert, with the seven measures."""
    panes = alert_panes(alerts, spec)
    return (
        panes.groupBy(windows_of("pane_start", spec).alias("window"))
        .agg(*merge_measures())
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *METRIC_COLUMNS[2:],
        )
    )


def alert_metrics_stream(alerts: DataFrame, spec: WindowSpec = DEFAULT_WINDOW) -> DataFrame:
    """Streaming form: a watermark on event time and one stateful aggregate.

    In update mode each micro-batch emits the running totals of the windows
    it touched; state of a window is dropped once the watermark passes its
    end. Declare this after the alert filter so that only alerts move the
    watermark.
    """
    return (
        alerts.withWatermark("event_time", spec.watermark)
        .groupBy(F.window("event_time", spec.length, spec.slide).alias("window"))
        .agg(*alert_measures())
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *METRIC_COLUMNS[2:],
        )
    )


def top_windows(metrics: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` windows with most alerts, ties by earlier start; ``rank`` 1..n."""
    from fleetpulse.operators.ranking import top_n

    ranked = top_n(metrics, n, [F.col("num_of_rows").desc(), F.col("window_start").asc()])
    return ranked.select("rank", *METRIC_COLUMNS)
