"""First delivery of each event id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("broker_time", "topic_partition", "msg_offset")


def first_per_event(readings: DataFrame, key: str = "event_id") -> DataFrame:
    """Keep, per ``key``, the row delivered first: earliest broker time, then
    lowest partition, then lowest offset.

    ``min_by`` is an ordinary aggregate, so each task reduces its own copies
    before the shuffle and an id repeated many times never gathers its rows
    in one place.
    """
    cols = [c for c in readings.columns if c != key]
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    return (
        readings.groupBy(key)
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("first"))
        .select(key, *[F.col(f"first.{c}").alias(c) for c in cols])
        .select(*readings.columns)
    )
