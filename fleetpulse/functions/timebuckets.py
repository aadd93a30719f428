"""Time bucketing that does not depend on the session time zone.

Buckets are computed on microseconds since the UTC epoch, so an hour, a day
or a pane is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}


def interval_micros(text: str) -> int:
    """Length of a duration such as '15 minutes' or '1 hour' in microseconds."""
    total = 0
    for amount, unit in re.findall(r"(\d+)\s*([a-z]+?)s?\b", text.strip().lower()):
        if unit not in _UNITS:
            raise ValueError(f"unsupported interval unit in {text!r}")
        total += int(amount) * _UNITS[unit]
    if total <= 0:
        raise ValueError(f"not a positive interval: {text!r}")
    return total


def floor_time(ts: str | Column, step_micros: int) -> Column:
    """Start of the epoch-aligned bucket of length ``step_micros`` holding ``ts``."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_micros)))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    days = F.floor(us / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)
