"""Sessions and runs equal a per-car replay, across bucket boundaries."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fleetpulse.operators.sessions import gap_sessions, mergeable, runs
from tests.replay import micros, replay_runs, replay_sessions

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 2, 12, 0, tzinfo=UTC)
SECOND = 1_000_000


def made_up_readings(seed=3):
    """Readings with exact-gap edges, minute-boundary crossings, ties, repeats and nulls."""
    rnd = random.Random(seed)
    rows = []
    for car in range(6):
        t = BASE + dt.timedelta(seconds=rnd.randint(0, 50))
        for i in range(300):
            step = rnd.choice([0, 1, 1, 1, 2, 2, 3, 59, 299, 300, 301, 600])
            t = t + dt.timedelta(seconds=step, microseconds=rnd.choice([0, 0, 1, 999_999]))
            speed = rnd.choice([None, 119, 120, 121, 130, 150, 60])
            rows.append((1000000 + car, f"id{car}-{i:04d}", t, speed, rnd.random() < 0.3))
            if rnd.random() < 0.05:
                rows.append(rows[-1])  # a repeated delivery
    # The test rig: one busy car with bursts at the same instant.
    for i in range(200):
        t = BASE + dt.timedelta(seconds=i // 3)
        rows.append((9412807, f"rig{i}", t, rnd.choice([121, 200, 20]), False))
    rows.append((1000001, "no-time", None, 150, True))
    return rows


SCHEMA = "car_id bigint, event_id string, event_time timestamp, speed int, is_alert boolean"


def test_gap_sessions_equal_the_replay(spark):
    rows = made_up_readings()
    df = spark.createDataFrame(rows, SCHEMA)
    got = gap_sessions(
        df, "car_id", "event_time", "5 minutes",
        [mergeable("count", "event_time", "readings"),
         mergeable("count_if", F.col("is_alert"), "alerts"),
         mergeable("max", "speed", "maximum_speed")],
    ).collect()
    expected = replay_sessions(
        [(r[0], None if r[2] is None else micros(r[2]), r[4], r[3]) for r in rows], 300 * SECOND
    )
    got = {(r.car_id, micros(r.session_start)): [micros(r.last_time), r.readings, r.alerts, r.maximum_speed]
           for r in got}
    assert got == {k: v for k, v in expected.items()}


def test_runs_equal_the_replay(spark):
    rows = made_up_readings()
    df = spark.createDataFrame(rows, SCHEMA)
    got = runs(
        df, "car_id", "event_time", ["event_id"], F.col("speed") > 120, "2 seconds",
        [mergeable("count", "event_time", "n"), mergeable("max", "speed", "top")],
    ).withColumnRenamed("last_time", "end").collect()
    expected = replay_runs(
        [(r[0], None if r[2] is None else micros(r[2]), r[1], r[3]) for r in rows],
        2 * SECOND,
        lambda s: s is not None and s > 120,
    )
    got = {(r.car_id, micros(r.run_start)): [micros(r.end), r.n, r.top] for r in got}
    assert got == expected


def test_session_bucket_must_not_exceed_gap(spark):
    import pytest

    df = spark.createDataFrame([(1, BASE)], "car_id bigint, event_time timestamp")
    with pytest.raises(ValueError):
        gap_sessions(df, "car_id", "event_time", "30 seconds", [mergeable("count", "event_time", "n")])
