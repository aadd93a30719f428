"""Physical plans: pruned scans, broadcast lookups, no Python in the hot path."""

import pytest

from fleetpulse.operators.enrich import enrich, join_misses
from fleetpulse.plans import approx, core, lateness, reports
from fleetpulse.plans.inputs import TelemetryTables


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job", [core.alert_metrics_batch, core.detect_alerts, reports.alerts_per_car, lateness.stream_late_alert_metrics]
)
def test_no_python_udfs(spark, data_dir, capsys, job):
    text = plan_text(job(spark, f"{data_dir}/sf0.001"), capsys)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_flagship_scan_reads_only_the_body(spark, data_dir, capsys):
    text = plan_text(core.alert_metrics_batch(spark, f"{data_dir}/sf0.001"), capsys)
    assert "ReadSchema: struct<msg_value:binary>" in text
    assert "BroadcastHashJoin" in text
    assert text.count("from_json") == 1


@pytest.fixture()
def no_broadcast(spark):
    """As with a fleet above the broadcast threshold."""
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)


@pytest.mark.parametrize("stage", [enrich, join_misses])
def test_a_large_fleet_is_shuffled_with_the_same_rows(spark, data_dir, capsys, no_broadcast, stage):
    t = TelemetryTables(spark, f"{data_dir}/odd")
    shuffled = stage(t.readings(), t.cars(), t.models(), t.colors())
    assert "SortMergeJoin" in plan_text(shuffled, capsys)
    rows = spark.createDataFrame(shuffled.collect(), shuffled.schema)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    small = stage(t.readings(), t.cars(), t.models(), t.colors())
    assert "BroadcastHashJoin" in plan_text(small, capsys)
    assert small.count() > 0
    assert rows.exceptAll(small).count() == 0 and small.exceptAll(rows).count() == 0


def test_audit_counts_an_alert_that_meets_no_rule(spark):
    """Both rows are made up for the test: a true alert and a planted false one."""
    alerts = spark.createDataFrame(
        [(130, 2000, 4, 4, " Black"), (60, 2000, 2, 2, "Grey")],
        "speed int, rpm int, gear int, expected_gear int, color_name string",
    )
    row = core.audit_alerts(alerts).first()
    assert (row.alert_rows, row.alerts_meeting_no_rule, row.num_of_black, row.num_of_silver) == (2, 1, 1, 1)


def test_pane_aggregation_precedes_the_window_fanout(spark, data_dir, capsys):
    text = plan_text(core.alert_metrics_batch(spark, f"{data_dir}/sf0.001"), capsys)
    first_agg = text.index("HashAggregate")
    assert "Expand" in text
    # The alert rows are aggregated to panes before any window expansion.
    assert text.rindex("Expand") < text.rindex("HashAggregate")
    assert first_agg >= 0
