"""Sketch-based jobs stay within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from fleetpulse.plans import approx
from fleetpulse.plans.inputs import TelemetryTables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_distinct_cars_per_window(spark, folder):
    got = approx.approx_distinct_cars_per_window(spark, folder).toPandas()
    alerts = TelemetryTables(spark, folder).alerts().where(F.col("event_time").isNotNull())
    exact = (
        alerts.select(F.window("event_time", "15 minutes", "1 minute").alias("w"), "car_id")
        .groupBy("w").agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("car_id").alias("cars"))
        .select(F.col("w.start").alias("window_start"), "alerts", "cars")
        .toPandas()
    )
    merged = exact.merge(got, on="window_start", suffixes=("", "_got"))
    assert len(merged) == len(exact) == len(got)
    assert (merged.alerts == merged.alerts_got).all()
    err = (merged.approx_cars - merged.cars).abs() / merged.cars.clip(lower=1)
    assert (err <= 0.15).all()
    assert (err <= 0.05).mean() >= 0.95


def test_speed_quantiles(spark, folder):
    got = approx.approx_speed_quantiles_by_model(spark, folder).toPandas()
    enriched = TelemetryTables(spark, folder).enriched().where(F.col("speed").isNotNull()).toPandas()
    groups = {
        key: sorted(g.speed)
        for key, g in enriched.groupby(["brand_name", "model_name"], dropna=False)
    }
    groups = {tuple(None if isinstance(k, float) else k for k in key): v for key, v in groups.items()}
    assert len(groups) == len(got)
    for row in got.itertuples():
        speeds = groups[(row.brand_name, row.model_name)]
        n = len(speeds)
        assert row.readings == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, row.approx_median_speed), (0.95, row.approx_p95_speed)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, s in enumerate(speeds) if s == value]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_heavy_hitters(spark, folder):
    got = {r.car_id: r.approx_alerts for r in approx.approx_top_alert_cars(spark, folder).collect()}
    alerts = TelemetryTables(spark, folder).alerts().toPandas()
    n = len(alerts)
    counts = alerts.dropna(subset=["car_id"]).groupby("car_id").size()
    for car, c in counts.items():
        if c > 0.011 * n:
            assert car in got
        if c < 0.009 * n:
            assert car not in got
        if car in got:
            assert abs(got[car] - c) <= 0.001 * n
