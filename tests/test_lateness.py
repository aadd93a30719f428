"""The watermark outcome equals a batch-by-batch replay of the counter."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetpulse.model import WindowSpec
from fleetpulse.operators.lateness import (
    broker_minute,
    dropped_alert_windows,
    late_alert_metrics,
    late_keyed_counts,
    update_log,
)
from tests.replay import MINUTE, micros, replay_counter

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 2, 12, 0, tzinfo=UTC)
COLORS = ["Black", " white", "\tGray", "grey ", "SILVER", "Red", None]


def made_up_alerts(seed=1, n=400):
    """Alert rows with late arrivals, null times and clock resets."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        broker = BASE + dt.timedelta(seconds=rnd.randint(0, 3 * 3600))
        kind = rnd.random()
        if kind < 0.05:
            event = None
        elif kind < 0.15:
            event = broker - dt.timedelta(minutes=rnd.randint(2, 90))  # late trip
        elif kind < 0.17:
            event = dt.datetime(2000, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=rnd.randint(0, 600))
        else:
            event = broker - dt.timedelta(milliseconds=rnd.randint(0, 999))
        rows.append((f"e{i}", event, broker, 1000000 + rnd.randint(0, 5), rnd.choice(COLORS),
                     rnd.choice([None, *range(0, 201, 7)]), rnd.randint(1, 7), rnd.randint(0, 8000)))
    return rows


SCHEMA = ("event_id string, event_time timestamp, broker_time timestamp, car_id bigint, "
          "color_name string, speed int, gear int, rpm int")


@pytest.fixture(scope="module")
def alerts(spark):
    return spark.createDataFrame(made_up_alerts(), SCHEMA)


def as_dicts(rows):
    return [
        {"event_time": None if r[1] is None else micros(r[1]), "broker": micros(r[2]), "car": r[3],
         "color": r[4], "speed": r[5], "gear": r[6], "rpm": r[7]}
        for r in rows
    ]


def test_late_metrics_equal_the_replay(spark, alerts):
    expected, dropped, _ = replay_counter(as_dicts(made_up_alerts()), lambda a: a["broker"] // MINUTE)
    got = {micros(r.window_start): r for r in late_alert_metrics(alerts, broker_minute()).collect()}
    assert set(got) == set(expected)
    for start, m in expected.items():
        r = got[start]
        assert (r.num_of_rows, r.num_of_black, r.num_of_white, r.num_of_silver) == (
            m["n"], m["black"], m["white"], m["silver"])
        assert (r.maximum_speed, r.maximum_gear, r.maximum_rpm) == (m["speed"], m["gear"], m["rpm"])
        assert micros(r.window_end) - start == 15 * MINUTE
    assert dropped > 0
    assert dropped_alert_windows(alerts, broker_minute()).first()[0] == dropped


def test_update_log_equals_the_replay(spark, alerts):
    _, _, log = replay_counter(as_dicts(made_up_alerts()), lambda a: a["broker"] // MINUTE)
    got = {(micros(r.batch_minute), micros(r.window_start)): r for r in update_log(alerts, broker_minute()).collect()}
    assert len(got) == len(log)
    for b, s, m in log:
        r = got[(b * MINUTE, s)]
        assert r.num_of_rows == m["n"] and r.num_of_silver == m["silver"] and r.maximum_rpm == m["rpm"]


def test_two_batches_split_at_an_instant(spark, alerts):
    cut = BASE + dt.timedelta(hours=1, minutes=30)
    batch = F.when(F.col("broker_time") < F.lit(cut), 0).otherwise(1)
    expected, _, _ = replay_counter(as_dicts(made_up_alerts()), lambda a: 0 if a["broker"] < micros(cut) else 1)
    got = {micros(r.window_start): r.num_of_rows for r in late_alert_metrics(alerts, batch).collect()}
    assert got == {s: m["n"] for s, m in expected.items()}


def test_per_car_tumbling_counts(spark, alerts):
    spec = WindowSpec("15 minutes", "15 minutes")
    rows = as_dicts(made_up_alerts())
    # The watermark is global: replay all cars together, then split per car.
    batches = {}
    for a in rows:
        if a["event_time"] is not None:
            batches.setdefault(a["broker"] // MINUTE, []).append(a)
    seen, expected = None, {}
    for b in sorted(batches):
        wm = None if seen is None else seen - MINUTE
        for a in batches[b]:
            start = a["event_time"] - a["event_time"] % (15 * MINUTE)
            if wm is None or start + 15 * MINUTE > wm:
                cell = expected.setdefault((a["car"], start), [0, None])
                cell[0] += 1
                if a["speed"] is not None:
                    cell[1] = a["speed"] if cell[1] is None else max(cell[1], a["speed"])
        top = max(a["event_time"] for a in batches[b])
        seen = top if seen is None else max(seen, top)
    got = {(r.car_id, micros(r.window_start)): [r.alerts, r.maximum_speed]
           for r in late_keyed_counts(alerts, broker_minute(), spec, "car_id").collect()}
    assert got == expected


def test_delay_sweep_matches_the_replay(spark, alerts):
    from fleetpulse.operators.lateness import delay_sweep

    delays = {"1 minute": MINUTE, "5 minutes": 5 * MINUTE, "1 hour": 60 * MINUTE}
    got = {r.delay: r for r in delay_sweep(alerts, broker_minute(), list(delays)).collect()}
    rows = as_dicts(made_up_alerts())
    for name, us in delays.items():
        _, dropped, _ = replay_counter(rows, lambda a: a["broker"] // MINUTE, delay=us)
        assert got[name].dropped_alert_windows == dropped
        assert got[name].alert_windows == 15 * sum(1 for a in rows if a["event_time"] is not None)
    assert got["1 hour"].dropped_alert_windows <= got["1 minute"].dropped_alert_windows
