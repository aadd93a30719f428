"""The alert rules as Spark column expressions.

A reading alerts when it is too fast, over-revving, or in another gear than
its speed calls for. Comparisons with a null operand are not true, so a
missing field never raises an alert by itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.model import DEFAULT_RULES, AlertRules


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def expected_gear(speed: str | Column = "speed", kmh_per_gear: float = 30.0) -> Column:
    """Gear a car should be in: ``speed / kmh_per_gear`` rounded half away from zero.

    Not clamped: speeds under half a step give gear 0, negative speeds give
    negative gears. ``round`` rounds half up (away from zero), unlike
    ``bround``. Null speed gives null.
    """
    return F.round(_col(speed) / F.lit(float(kmh_per_gear))).cast("int")


def speed_rule(rules: AlertRules = DEFAULT_RULES) -> Column:
    return F.col("speed") > F.lit(rules.max_speed)


def gear_rule() -> Column:
    return F.col("gear") != F.col("expected_gear")


def rpm_rule(rules: AlertRules = DEFAULT_RULES) -> Column:
    return F.col("rpm") > F.lit(rules.max_rpm)


def alert_condition(rules: AlertRules = DEFAULT_RULES) -> Column:
    """True when at least one rule holds; null or false otherwise."""
    return speed_rule(rules) | gear_rule() | rpm_rule(rules)


def rules_met(rules: AlertRules = DEFAULT_RULES) -> Column:
    """Number of rules that hold (0..3), counting null comparisons as false."""
    flags = [speed_rule(rules), gear_rule(), rpm_rule(rules)]
    total = F.lit(0)
    for flag in flags:
        total = total + F.coalesce(flag, F.lit(False)).cast("int")
    return total
