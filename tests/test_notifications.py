"""Chained silences equal a plain scan per car."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators.notifications import notifications
from fleetpulse.operators.sessions import mergeable
from tests.replay import micros

BASE = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)
SILENCE = 900


def scanned(alerts):
    """(car, notified) -> [alerts, top speed], going through each car's alerts in order."""
    found, last = {}, {}
    for car, at, speed in sorted((a for a in alerts if a[0] and a[1]), key=lambda a: a[:2]):
        if car not in last or at - last[car] >= dt.timedelta(seconds=SILENCE):
            last[car] = at
            found[car, at] = [0, 0]
        own = found[car, last[car]]
        own[0], own[1] = own[0] + 1, max(own[1], speed)
    return found


def notified(spark, alerts):
    df = spark.createDataFrame(alerts, "car_id long, event_time timestamp, speed int")
    measures = [mergeable("count", "event_time", "alerts"), mergeable("max", "speed", "top")]
    rows = notifications(df.repartition(4), "car_id", "event_time", "15 minutes", measures).collect()
    return {(r.car_id, micros(r.notified_at)): [r.alerts, r.top] for r in rows}


def made_up_alerts(seed):
    """Made-up alerts: exact silences, ties, repeats, long gaps, and a car that never stops."""
    pick, rows = random.Random(seed), defaultdict(list)
    for car in range(1, 8):
        at = BASE
        for _ in range(150):
            step = pick.choice([0, 1, 20, 59, 60, 300, 600, 899, 900, 901, 5000])
            at += dt.timedelta(seconds=step, microseconds=pick.choice([0, 0, 1, 999_999]))
            rows[car].append((car, at, pick.randint(1, 200)))
    rows[9] = [(9, BASE + dt.timedelta(seconds=7 * i + pick.random()), i % 150) for i in range(3000)]
    return [row for own in rows.values() for row in own] + [(None, BASE, 1), (1, None, 1), rows[1][0]]


@pytest.mark.parametrize("seed", [1, 2])
def test_notifications_equal_a_scan(spark, seed):
    alerts = made_up_alerts(seed)
    expected = {(car, micros(at)): own for (car, at), own in scanned(alerts).items()}
    found = notified(spark, alerts)
    assert found == expected
    assert sum(n for n, _ in found.values()) == len(alerts) - 2


def test_no_alerts(spark):
    assert notified(spark, []) == {}


def test_silences_under_a_minute_are_refused(spark):
    with pytest.raises(ValueError):
        notifications(spark.range(1).withColumn("t", F.current_timestamp()), "id", "t", "30 seconds", [])
