"""What a streaming window counter keeps when alerts arrive over time.

Structured Streaming advances the event-time watermark between
micro-batches: before batch ``b`` it is the latest event time seen in
earlier batches minus the allowed delay, and an alert of batch ``b`` only
updates those of its windows that end after it. These functions compute
that outcome for a landed topic in one distributed pass, with batches
defined by arrival (for example one per broker-time minute), instead of
replaying thousands of micro-batches.

The alerts are first reduced to panes keyed by (batch, event-time pane):
partial measures plus the latest event time. Every later step works on the
pane rows, whose number is bounded by batches x panes with data, not by the
number of alerts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.timebuckets import floor_time, interval_micros
from fleetpulse.model import DEFAULT_WINDOW, METRIC_COLUMNS, WindowSpec
from fleetpulse.session import materialize
from fleetpulse.operators.windows import (
    alert_measures,
    merge_measures,
    pane_micros,
    windows_of,
)

MINUTE = interval_micros("1 minute")


def broker_minute(col: str = "broker_time") -> Column:
    """Micro-batch of a message when one batch is cut per broker-time minute."""
    return floor_time(col, MINUTE)


def batch_panes(
    alerts: DataFrame, batch: Column, spec: WindowSpec = DEFAULT_WINDOW, *keys: str
) -> DataFrame:
    """Partial measures per (``keys``, batch, pane). Alerts without an event
    time count nowhere and never move the watermark, so they are dropped."""
    return (
        alerts.where(F.col("event_time").isNotNull())
        .groupBy(
            *keys,
            batch.alias("batch"),
            floor_time("event_time", pane_micros(spec)).alias("pane_start"),
        )
        .agg(*alert_measures(), F.max("event_time").alias("max_event_time"))
    )


def batch_watermarks(panes: DataFrame, delay: str) -> DataFrame:
    """Watermark in force before each batch: the latest event time of all
    earlier batches minus ``delay`` (null before the first).

    The running maximum runs over one row per batch, a table bounded by the
    time span divided by the batch length, so a single ordered window is fine.
    """
    per_batch = panes.groupBy("batch").agg(F.max("max_event_time").alias("batch_max"))
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.max("batch_max").over(earlier)
    return per_batch.select(
        "batch",
        F.timestamp_micros(F.unix_micros(seen) - F.lit(interval_micros(delay))).alias("watermark"),
    )


def judged_windows(
    alerts: DataFrame, batch: Column, spec: WindowSpec = DEFAULT_WINDOW, *keys: str
) -> DataFrame:
    """One row per (keys, batch, pane, window) with the pane's measures and
    ``counted``: whether the window still ended after the watermark."""
    panes = materialize(batch_panes(alerts, batch, spec, *keys))
    marks = batch_watermarks(panes, spec.watermark)
    return (
        panes.join(marks, "batch")
        .select("*", windows_of("pane_start", spec).alias("window"))
        .withColumn(
            "counted",
            F.col("watermark").isNull() | (F.col("window.end") > F.col("watermark")),
        )
    )


def _metrics_columns(window: str = "window") -> list[Column]:
    return [
        F.col(f"{window}.start").alias("window_start"),
        F.col(f"{window}.end").alias("window_end"),
        *[F.col(c) for c in METRIC_COLUMNS[2:]],
    ]


def kept_metrics(judged: DataFrame) -> DataFrame:
    """Final window measures over the judged pairs the counter keeps."""
    kept = judged.where("counted")
    return kept.groupBy("window").agg(*merge_measures()).select(*_metrics_columns())


def dropped_pairs(judged: DataFrame) -> DataFrame:
    """One row: the alert-window pairs the watermark dropped."""
    dropped = judged.where(~F.col("counted"))
    return dropped.agg(F.coalesce(F.sum("num_of_rows"), F.lit(0)).alias("dropped_alert_windows"))


def late_alert_metrics(
    alerts: DataFrame, batch: Column, spec: WindowSpec = DEFAULT_WINDOW
) -> DataFrame:
    """Final window measures over the alerts the counter keeps."""
    return kept_metrics(judged_windows(alerts, batch, spec))


def loss_by_window(alerts: DataFrame, batch: Column, spec: WindowSpec = DEFAULT_WINDOW) -> DataFrame:
    """Per window: all its alerts and those the counter keeps, from one pass."""
    judged = judged_windows(alerts, batch, spec)
    return judged.groupBy("window").agg(
        F.sum("num_of_rows").alias("batch_rows"),
        F.sum(F.when(F.col("counted"), F.col("num_of_rows")).otherwise(0)).alias("stream_rows"),
    ).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "batch_rows",
        "stream_rows",
        F.greatest(F.col("batch_rows") - F.col("stream_rows"), F.lit(0)).alias("lost_rows"),
    )


def dropped_alert_windows(
    alerts: DataFrame, batch: Column, spec: WindowSpec = DEFAULT_WINDOW
) -> DataFrame:
    """One row: the alert-window pairs the watermark dropped."""
    return dropped_pairs(judged_windows(alerts, batch, spec))


def update_log(alerts: DataFrame, batch: Column, spec: WindowSpec = DEFAULT_WINDOW) -> DataFrame:
    """Rows an update-mode counter emits: per batch, every window it touched
    with that window's running totals after the batch."""
    judged = judged_windows(alerts, batch, spec).where("counted")
    per_batch = judged.groupBy("batch", "window").agg(*merge_measures())
    so_far = Window.partitionBy("window").orderBy("batch").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = [
        F.sum(c).over(so_far).alias(c) for c in METRIC_COLUMNS[2:6]
    ] + [F.max(c).over(so_far).alias(c) for c in METRIC_COLUMNS[6:]]
    return per_batch.select(F.col("batch").alias("batch_minute"), "window", *running).select(
        "batch_minute", *_metrics_columns()
    )


def late_keyed_counts(
    alerts: DataFrame, batch: Column, spec: WindowSpec, key: str
) -> DataFrame:
    """Per ``key`` and window: counted alerts and top speed. The watermark is
    global (one per query), so it is computed over all keys together."""
    judged = judged_windows(alerts, batch, spec, key).where("counted")
    return judged.groupBy(key, "window").agg(
        F.sum("num_of_rows").alias("alerts"), F.max("maximum_speed").alias("maximum_speed")
    ).select(
        key,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "alerts",
        "maximum_speed",
    )


def delay_sweep(
    alerts: DataFrame, batch: Column, delays: list[str], spec: WindowSpec = DEFAULT_WINDOW
) -> DataFrame:
    """Alert-window pairs kept and dropped for each candidate watermark delay.

    The panes and the running event-time maximum do not depend on the delay,
    so they are computed once; each delay only shifts the watermark.
    """
    panes = materialize(batch_panes(alerts, batch, spec))
    per_batch = panes.groupBy("batch").agg(F.max("max_event_time").alias("batch_max"))
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    seen = per_batch.select("batch", F.unix_micros(F.max("batch_max").over(earlier)).alias("seen_us"))
    options = F.array(
        *[F.struct(F.lit(d).alias("delay"), F.lit(interval_micros(d)).alias("delay_us")) for d in delays]
    )
    pairs = panes.join(seen, "batch").select(
        "num_of_rows", windows_of("pane_start", spec).alias("window"), "seen_us", F.inline(options)
    )
    dropped = F.col("seen_us").isNotNull() & (
        F.unix_micros(F.col("window.end")) <= F.col("seen_us") - F.col("delay_us")
    )
    return (
        pairs.groupBy("delay", "delay_us")
        .agg(
            F.sum("num_of_rows").alias("alert_windows"),
            F.sum(F.when(dropped, F.col("num_of_rows")).otherwise(0)).alias("dropped_alert_windows"),
            F.count_distinct(F.when(dropped, F.col("window.start"))).alias("windows_short"),
        )
        .select(
            "delay",
            (F.col("delay_us") / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
            "alert_windows",
            "dropped_alert_windows",
            (F.col("dropped_alert_windows") / F.col("alert_windows")).cast("double").alias("dropped_share"),
            "windows_short",
        )
    )
