"""Rule vectors run through the real column expressions."""

import pytest

from fleetpulse.functions import (
    alert_condition,
    color_family,
    expected_gear,
    is_silver,
    normalize_color,
    rules_met,
)
from fleetpulse.model import AlertRules


def test_expected_gear_rounds_half_away_from_zero(spark):
    speeds = [0, 14, 15, 45, 75, 135, 195, 200, -15, -16, -45, None]
    want = [0, 0, 1, 2, 3, 5, 7, 7, -1, -1, -2, None]
    df = spark.createDataFrame([(s,) for s in speeds], "speed int")
    got = [r[0] for r in df.select(expected_gear("speed")).collect()]
    assert got == want


def test_expected_gear_with_other_step(spark):
    df = spark.createDataFrame([(12,), (13,), (37,), (38,), (100,)], "speed int")
    got = [r[0] for r in df.select(expected_gear("speed", 25)).collect()]
    assert got == [0, 1, 1, 2, 4]


ALERT_CASES = [
    # speed, rpm, gear, alert?
    (121, 1000, 4, True),   # speed rule
    (60, 6001, 2, True),    # rpm rule
    (60, 1000, 1, True),    # gear rule
    (60, 1000, 2, False),   # a normal reading
    (120, 6000, 4, False),  # limits are strict
    (0, 0, 1, True),        # a parked car expects gear 0
    (75, 1000, 3, False),   # 2.5 rounds up to 3
    (200, 8000, 1, True),   # three rules, one row
    (-15, 1000, 0, True),   # expected gear -1
    (None, 7000, 2, True),  # null OR true
    (None, 1000, 2, False), # null OR false is not an alert
    (60, 1000, None, False),  # a missing gear is not a mismatch
]


@pytest.mark.parametrize("speed,rpm,gear,alert", ALERT_CASES)
def test_alert_rule(spark, speed, rpm, gear, alert):
    df = spark.createDataFrame([(speed, rpm, gear)], "speed int, rpm int, gear int").withColumn(
        "expected_gear", expected_gear("speed")
    )
    assert df.where(alert_condition()).count() == (1 if alert else 0)


def test_rules_met_counts_true_rules_only(spark):
    df = spark.createDataFrame(
        [(200, 8000, 1), (None, 7000, 2), (60, 1000, 2)], "speed int, rpm int, gear int"
    ).withColumn("expected_gear", expected_gear("speed"))
    assert [r[0] for r in df.select(rules_met()).collect()] == [3, 1, 0]


def test_custom_limits(spark):
    rules = AlertRules(max_speed=100, max_rpm=5500, kmh_per_gear=25)
    df = spark.createDataFrame([(101, 1000, 4), (100, 5500, 4), (100, 5501, 4)], "speed int, rpm int, gear int")
    df = df.withColumn("expected_gear", expected_gear("speed", rules.kmh_per_gear))
    assert [r[0] for r in df.select(alert_condition(rules)).collect()] == [True, False, True]


SILVER_CASES = [
    ("Gray", True),
    ("grey", True),
    (" SILVER ", True),
    ("Blue", False),
    ("\tGray", False),      # tabs are not trimmed
    ("Grey ", False),  # nor no-break spaces
    (None, False),
]


@pytest.mark.parametrize("name,silver", SILVER_CASES)
def test_silver_family(spark, name, silver):
    df = spark.createDataFrame([(name,)], "color_name string")
    assert df.select(is_silver()).first()[0] is silver


def test_color_family_names(spark):
    names = ["Black", "black ", "WHITE", "Pearl White", "Weiß", " silver ", None, "Graphite"]
    df = spark.createDataFrame([(n,) for n in names], "color_name string")
    rows = df.select(normalize_color(), color_family()).collect()
    assert [r[1] for r in rows] == ["black", "black", "white", "other", "other", "silver", "other", "other"]
    assert rows[4][0] == "weiß"
    assert rows[6][0] is None
