"""Column expressions: each business rule is defined once, here."""

from fleetpulse.functions.colors import color_family, is_silver, normalize_color
from fleetpulse.functions.rules import (
    alert_condition,
    expected_gear,
    gear_rule,
    rpm_rule,
    rules_met,
    speed_rule,
)
from fleetpulse.functions.timebuckets import (
    floor_time,
    interval_micros,
    utc_date,
)

__all__ = [
    "alert_condition",
    "color_family",
    "expected_gear",
    "floor_time",
    "gear_rule",
    "interval_micros",
    "is_silver",
    "normalize_color",
    "rpm_rule",
    "rules_met",
    "speed_rule",
    "utc_date",
]
