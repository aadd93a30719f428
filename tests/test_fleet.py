"""Dimension snapshots: the latest snapshot counts, previews and key checks."""

import pytest
from pyspark.errors import AnalysisException

from fleetpulse.operators.enrich import fleet_dimension
from fleetpulse.plans.fleet import (
    generate_fleet,
    preview,
    publish,
    publish_color_catalogue,
)
from fleetpulse.plans.inputs import TelemetryTables
from fleetpulse.streaming.jobs import Dimensions


def test_readers_see_only_the_latest_snapshot(spark, scratch, capsys):
    path = f"{scratch}/cars"
    # Made-up fleet rows, with a repeated row and nulls.
    first = spark.createDataFrame(
        [(1000003, 1, 11, 1), (1000001, None, 12, None), (1000001, None, 12, None)],
        "car_id bigint, driver_id bigint, model_id bigint, color_id bigint",
    )
    assert publish(first, path, "car_id").count() == 3
    said = capsys.readouterr().out
    assert "published 3 rows" in said and said.index("1000001") < said.index("1000003")
    second = spark.createDataFrame([(1000002, 2, 13, 2)], first.schema)
    publish(second, path, "car_id")
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1000002, 2, 13, 2)]
    dims = Dimensions.from_paths(spark, path, path, path)
    assert [tuple(r) for r in dims.cars.collect()] == [(1000002, 2, 13, 2)]


def test_a_running_reader_keeps_its_snapshot(spark, scratch):
    rows = spark.range(3).toDF("k")
    before = publish(rows, f"{scratch}/dim", "k")
    publish(rows.where("k = 1"), f"{scratch}/dim", "k")
    assert before.count() == 3
    assert spark.read.parquet(f"{scratch}/dim").count() == 1


def test_a_folder_that_holds_something_else_is_not_replaced(spark, scratch):
    spark.range(5).write.parquet(f"{scratch}/mine")
    with pytest.raises(AnalysisException):
        publish(spark.range(2), f"{scratch}/mine", "id")
    assert spark.read.parquet(f"{scratch}/mine").count() == 5


def test_a_job_publishes_to_one_place(spark, data_dir, scratch):
    path = f"{scratch}/published/colors"
    publish_color_catalogue(spark, f"{data_dir}/sf0.001", path)
    spark.createDataFrame([(7, "Plum")], "color_id bigint, color_name string").write.parquet(
        f"{scratch}/car_colors.parquet"
    )
    publish_color_catalogue(spark, scratch, path)
    rows = spark.read.parquet(path).collect()
    assert [tuple(r) for r in rows] == [(7, "Plum")]


def test_a_generated_fleet_finds_its_models_and_colors(spark, data_dir, capsys):
    folder = f"{data_dir}/sf0.001"
    fleet = generate_fleet(spark, folder)
    assert "published 20 rows" in capsys.readouterr().out
    assert fleet.select("car_id").distinct().count() == fleet.select("driver_id").distinct().count() == 20
    t = TelemetryTables(spark, folder)
    assert fleet_dimension(fleet, t.models(), t.colors()).count() == 20
    assert fleet.exceptAll(generate_fleet(spark, folder)).isEmpty()


def test_preview_is_the_first_rows_by_key(spark):
    df = spark.createDataFrame([(i,) for i in range(50, 0, -1)], "k int")
    assert [r.k for r in preview(df, "k", 5).collect()] == [1, 2, 3, 4, 5]


def test_quarantine_of_a_clean_topic_is_empty(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    from fleetpulse.plans.core import quarantine_invalid_messages
    from fleetpulse.sources.tables import read_table

    clean = read_table(spark, f"{data_dir}/sf0.001", "sensor_messages").where(
        F.get_json_object(F.col("msg_value").cast("string"), "$.event_id").isNotNull()
    )
    clean.write.parquet(f"{scratch}/sensor_messages.parquet")
    got = quarantine_invalid_messages(spark, scratch)
    assert got.count() == 0 and "reason" in got.columns
