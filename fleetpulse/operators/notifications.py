"""One notification per car, then silence: each notification decides when the next may come.

Which alert notifies next depends on the one before, back to a car's first
alert, so a plain scan would put all alerts of a car into one task. Here
every alert first gets a pointer to the one that would follow it. Doubling the
pointers (two steps at once, then four, and so on) finds all notifications
in a number of rounds that grows with the logarithm of their number; each round joins
by car and time, which spreads a busy car over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.timebuckets import interval_micros
from fleetpulse.session import stored

_MINUTE = interval_micros("1 minute")
_MINUTE_OF = f"_at div {_MINUTE}"


def _with_minutes(instants: DataFrame, key: str, silence: int) -> DataFrame:
    """One row per key and minute with alerts, with ``_start`` of their stretch.

    A stretch has no gap of ``silence``, so its first alert always notifies. It is
    ``_long`` if others of its alerts may notify too.
    """
    minutes = instants.groupBy(key, F.expr(_MINUTE_OF).alias("_minute")).agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    timeline = Window.partitionBy(key).orderBy("_minute")
    apart = F.col("_first") - F.lag("_last").over(timeline)
    start = F.when(F.coalesce(apart >= silence, F.lit(True)), F.col("_first"))
    minutes = minutes.withColumn("_start", F.last(start, ignorenulls=True).over(timeline))
    whole = F.max("_last").over(Window.partitionBy(key, "_start"))
    return minutes.select(key, "_minute", "_start", (whole - F.col("_start") >= silence).alias("_long"))


def _pointers(instants: DataFrame, key: str, silence: int) -> DataFrame:
    """(key, _start, _at, _next): the first alert of the stretch at or after ``_at + silence``, if any.

    It is looked for in the minute of that time, and else is the first of the next minute with alerts.
    """
    stretch = [key, "_start"]
    alert = instants.select(*stretch, "_at", F.col("_at").alias("_alert"), F.lit(None).cast("long").alias("_from"))
    asked = instants.select(*stretch, (F.col("_at") + silence).alias("_at"), F.lit(None).cast("long"), "_at")
    both = alert.union(asked).withColumn("_minute", F.expr(_MINUTE_OF))
    within = Window.partitionBy(*stretch, "_minute").orderBy("_at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    found = both.withColumn("_within", F.min("_alert").over(within)).where("_from is not null")
    minutes = both.groupBy(*stretch, "_minute").agg(F.min("_alert").alias("_alert"))
    onward = Window.partitionBy(*stretch).orderBy("_minute").rowsBetween(1, Window.unboundedFollowing)
    minutes = minutes.select(*stretch, "_minute", F.min("_alert").over(onward).alias("_later"))
    found = found.join(minutes, [*stretch, "_minute"]).withColumn("_next", F.coalesce("_within", "_later"))
    return found.where("_next is not null").select(*stretch, F.col("_from").alias("_at"), "_next")


def _chained(starts: DataFrame, pointers: DataFrame, key: str) -> DataFrame:
    """All (key, _start, _at) that the pointers lead to from ``starts``, these included."""
    stretch = [key, "_start"]
    found = new = starts
    while not new.isEmpty():
        pointers = stored(pointers, "alert-pointers")
        new = found.join(pointers, [*stretch, "_at"]).select(*stretch, F.col("_next").alias("_at"))
        new = stored(new, "alert-notifications")
        found = found.union(new)
        onward = pointers.select(*stretch, F.col("_at").alias("_next"), F.col("_next").alias("_after"))
        pointers = pointers.join(onward, [*stretch, "_next"]).select(*stretch, "_at", F.col("_after").alias("_next"))
    return found


def notifications(
    alerts: DataFrame, key: str, time: str, silence: str, measures: list[tuple[Column, Column]]
) -> DataFrame:
    """The alerts that notify, with ``measures`` over all alerts from each up to the end of its silence.

    Per ``key``, the first alert notifies. Those less than ``silence`` after it are muted
    and do not prolong the silence; the next one notifies again. Alerts at the same time make
    one notification. Returns key, ``notified_at`` and the measures (pairs from
    ``sessions.mergeable``). Alerts without a key or time are left out.
    """
    gap = interval_micros(silence)
    if gap < _MINUTE:
        raise ValueError("the silence lasts a minute or longer")
    alerts = alerts.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    instants = alerts.groupBy(key, F.unix_micros(time).alias("_at")).agg(*[partial for partial, _ in measures])
    instants = stored(instants, "alert-times").withColumn("_minute", F.expr(_MINUTE_OF))
    minutes = stored(_with_minutes(instants, key, gap), "alert-minutes")

    starts = minutes.select(key, "_start", "_long", F.col("_start").alias("_at")).distinct()
    long = instants.join(minutes.where("_long"), [key, "_minute"]).select(key, "_start", "_at")
    chained = _chained(starts.where("_long").drop("_long"), _pointers(long, key, gap), key)
    found = chained.union(starts.where("not _long").drop("_long"))

    # At most one alert notifies in a minute; earlier ones there belong to the notification before.
    own = found.select(key, F.expr(_MINUTE_OF).alias("_minute"), F.col("_at").alias("_own"))
    earlier = Window.partitionBy(key).orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select(key, "_minute").join(own, [key, "_minute"], "left")
    minutes = minutes.withColumn("_before", F.max("_own").over(earlier))
    notified = F.when(F.col("_at") >= F.col("_own"), F.col("_own")).otherwise(F.col("_before"))
    joined = instants.join(minutes, [key, "_minute"])
    return joined.groupBy(key, F.timestamp_micros(notified).alias("notified_at")).agg(*[merge for _, merge in measures])
