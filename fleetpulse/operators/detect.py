"""Alert detection: keep enriched readings that break at least one rule."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetpulse.functions.rules import alert_condition
from fleetpulse.model import DEFAULT_RULES, AlertRules


def detect_alerts(enriched: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Rows with speed over the limit, a gear other than ``expected_gear`` or
    rpm over the limit. Limits are strict, null comparisons are not true, a
    row breaking several rules appears once, and repeats are kept.

    The rule trusts the ``expected_gear`` column it is given. On a fused plan
    Catalyst pushes this filter below the dimension join.
    """
    return enriched.where(alert_condition(rules))
