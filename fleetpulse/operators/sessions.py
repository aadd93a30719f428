"""Per-car gaps-and-islands without sending a car's rows to one task.

A per-car ordered window would sort all readings of a car in a single task,
and one test rig may send a large share of all traffic. Both operators here
cut each car's timeline into short buckets (one minute), do the row-level
work inside a bucket, and carry state across buckets on a table with one
row per car and bucket, which is bounded by the time span, not the traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.timebuckets import floor_time, interval_micros
from fleetpulse.session import materialize

BUCKET = interval_micros("1 minute")


def _micros(c: str | Column) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def gap_sessions(
    rows: DataFrame,
    key: str,
    time: str,
    gap: str,
    measures: list[Column],
    bucket_micros: int = BUCKET,
) -> DataFrame:
    """Sessions per ``key``: rows stay in one session while each next row
    comes less than ``gap`` after the previous one.

    ``measures`` must be mergeable aggregates written over the input rows;
    they are first computed per (key, bucket) and then re-aggregated per
    session with the same names (counts are summed, maxima maxed), so pass
    them as ``(partial, merge)`` pairs through :func:`mergeable`.

    Exactness: with buckets no longer than ``gap``, two rows of one bucket
    are less than ``gap`` apart, so a session can only start at the first
    row of a bucket.
    """
    gap_us = interval_micros(gap)
    if bucket_micros > gap_us:
        raise ValueError("bucket must not be longer than the session gap")
    partial = [m[0] for m in measures]
    merge = [m[1] for m in measures]
    buckets = (
        rows.where(F.col(time).isNotNull())
        .groupBy(key, floor_time(time, bucket_micros).alias("_bucket"))
        .agg(F.min(time).alias("_first"), F.max(time).alias("_last"), *partial)
    )
    timeline = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_last").over(timeline)
    starts = F.when(
        prev_last.isNull() | (_micros("_first") - _micros(prev_last) >= gap_us), F.col("_first")
    )
    flagged = buckets.withColumn("_start", starts)
    session = F.last("_start", ignorenulls=True).over(
        timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        flagged.withColumn("session_start", session)
        .groupBy(key, "session_start")
        .agg(F.max("_last").alias("last_time"), *merge)
    )


def mergeable(kind: str, column: Column | str, name: str) -> tuple[Column, Column]:
    """A measure as (partial over rows, merge over partials) named ``name``."""
    col = F.col(column) if isinstance(column, str) else column
    if kind == "count":
        return F.count(F.lit(1)).alias(name), F.sum(name).alias(name)
    if kind == "count_if":
        return F.count_if(col).alias(name), F.sum(name).alias(name)
    if kind == "max":
        return F.max(col).alias(name), F.max(name).alias(name)
    if kind == "min":
        return F.min(col).alias(name), F.min(name).alias(name)
    raise ValueError(kind)


def runs(
    rows: DataFrame,
    key: str,
    time: str,
    tiebreak: list[str],
    member: Column,
    max_step: str,
    measures: list[tuple[Column, Column]],
    bucket_micros: int = BUCKET,
) -> DataFrame:
    """Maximal runs per ``key`` in order of ``time`` and then ``tiebreak``, nulls first.

    A run is a sequence of consecutive rows that all satisfy ``member``,
    each at most ``max_step`` after the previous one; a non-member row or a
    longer step ends it. Returns one row per run: ``key``, ``run_start`` (time
    of its first row), ``last_time`` and the ``measures`` (pairs from
    :func:`mergeable`). Two runs of one key can only start at the same
    instant when a non-member row with that same time separates them; they
    are then reported together.

    The rows are sorted once, inside (key, bucket) partitions, and folded
    into run fragments (the part of a run inside one bucket). Everything
    after that works on fragments: each bucket reports its first and last
    row and whether it is one unbroken run, an ordered window over a key's
    buckets carries the start of runs that cross bucket boundaries, and the
    fragments of a run are merged.
    """
    step_us = interval_micros(max_step)
    partial = [m[0] for m in measures]
    merge = [m[1] for m in measures]
    r = rows.where(F.col(time).isNotNull()).select(
        "*",
        floor_time(time, bucket_micros).alias("_bucket"),
        F.coalesce(member, F.lit(False)).alias("_in"),
    )
    local = Window.partitionBy(key, "_bucket").orderBy(time, *tiebreak)
    prev_in = F.lag("_in").over(local)
    prev_t = F.lag(time).over(local)
    starts = F.col("_in") & (
        prev_in.isNull() | ~prev_in | (_micros(time) - _micros(prev_t) > step_us)
    )
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rn = F.row_number().over(local)
    run_rn = F.last(F.when(starts, rn), ignorenulls=True).over(upto)
    # Fragment 1 is the run that begins at the bucket's first row; non-member
    # rows form fragment -1. Aggregates use primitive types only, so they run
    # as hash aggregations.
    r = r.withColumn("_rn", rn).withColumn(
        "_frag", F.when(F.col("_in"), run_rn).otherwise(F.lit(-1))
    )
    # Read by two branches below, so written once instead of sorting the
    # rows twice; it holds about one row per run and bucket.
    fragments = materialize(
        r.groupBy(key, "_bucket", "_frag").agg(
            F.min("_rn").alias("_first_rn"),
            F.max("_rn").alias("_last_rn"),
            F.min(time).alias("_start"),
            F.max(time).alias("_end"),
            *partial,
        )
    )
    member = F.col("_frag") > 0
    buckets = fragments.groupBy(key, "_bucket").agg(
        F.min_by(member, "_first_rn").alias("first_in"),
        F.min("_start").alias("first_t"),
        F.max_by(member, "_last_rn").alias("last_in"),
        F.max("_end").alias("last_t"),
        # Start of the member fragment holding the bucket's last row, if any.
        F.max_by(F.when(member, F.col("_start")), "_last_rn").alias("last_run_t"),
        ((F.count(F.lit(1)) == 1) & (F.min("_frag") == 1)).alias("whole"),
    )
    timeline = Window.partitionBy(key).orderBy("_bucket")
    connects = (
        F.col("first_in")
        & F.coalesce(F.lag("last_in").over(timeline), F.lit(False))
        & (_micros("first_t") - _micros(F.lag("last_t").over(timeline)) <= step_us)
    )
    seed = F.when(~connects, F.col("first_t")).when(
        ~F.lag("whole").over(timeline), F.lag("last_run_t").over(timeline)
    )
    anchors = buckets.select(
        key,
        "_bucket",
        F.last(seed, ignorenulls=True)
        .over(timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("_anchor"),
    )
    run_start = F.when(F.col("_frag") == 1, F.col("_anchor")).otherwise(F.col("_start"))
    return (
        fragments.where(F.col("_frag") > 0)
        .join(anchors, [key, "_bucket"])
        .groupBy(key, run_start.alias("run_start"))
        .agg(F.max("_end").alias("last_time"), *merge)
    )
