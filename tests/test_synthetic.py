"""The seeded reading generator."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from fleetpulse.model import READING_SCHEMA
from fleetpulse.sources.messages import valid_readings
from fleetpulse.sources.synthetic import generate_readings, reading_messages

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


@pytest.fixture(scope="module")
def fleet(spark):
    # Made-up fleet rows: a repeated car and a null id.
    return spark.createDataFrame([(1000001,), (1000002,), (1000002,), (None,), (1234567,)], "car_id bigint")


def test_shape_ranges_and_ids(spark, fleet):
    rows = generate_readings(fleet, START, 30, 7).collect()
    assert len(rows) == 3 * 30
    assert len({r.event_id for r in rows}) == len(rows)
    assert all(UUID4.match(r.event_id) for r in rows)
    assert all(0 <= r.speed <= 200 and 0 <= r.rpm <= 8000 and 1 <= r.gear <= 7 for r in rows)
    times = sorted({r.event_time for r in rows if r.car_id == 1000001})
    assert times[0] == dt.datetime(2026, 3, 2) and len(times) == 30
    assert times[-1] - times[0] == dt.timedelta(seconds=29)


def test_same_parameters_same_rows_whatever_the_partitioning(spark, fleet):
    a = generate_readings(fleet.repartition(1), START, 20, 7)
    b = generate_readings(fleet.repartition(7), START, 20, 7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = generate_readings(fleet, START, 20, 8)
    assert a.join(c, ["car_id", "event_time", "speed", "rpm", "gear"]).count() < 20


def test_messages_decode_back_to_the_rows(spark, fleet):
    readings = generate_readings(fleet, START + dt.timedelta(microseconds=123456), 5, 1)
    messages = reading_messages(readings)
    assert messages.where(~F.col("msg_value").contains("+00:00")).count() == 0
    back = valid_readings(messages, READING_SCHEMA, keep=())
    assert back.exceptAll(readings).count() == 0 and readings.exceptAll(back).count() == 0


def test_empty_fleet_is_an_error(spark):
    with pytest.raises(ValueError):
        generate_readings(spark.createDataFrame([(None,)], "car_id bigint"), START, 5, 1)


def test_generated_fleet_has_distinct_ids_in_range(spark):
    from fleetpulse.sources.synthetic import generate_fleet

    fleet = generate_fleet(spark, 5000, 11, [11, 12, 13], [1, 2])
    rows = fleet.collect()
    assert len({r.car_id for r in rows}) == 5000 and len({r.driver_id for r in rows}) == 5000
    assert all(1_000_000 <= r.car_id <= 9_999_999 for r in rows)
    assert all(100_000_000 <= r.driver_id <= 999_999_999 for r in rows)
    assert {r.model_id for r in rows} == {11, 12, 13} and {r.color_id for r in rows} == {1, 2}
    again = generate_fleet(spark, 5000, 11, [11, 12, 13], [1, 2]).repartition(3)
    assert fleet.exceptAll(again).count() == 0


def test_generated_fleet_size_is_bounded(spark):
    from fleetpulse.sources.synthetic import generate_fleet

    with pytest.raises(ValueError):
        generate_fleet(spark, 9_000_001, 1, [1], [1])


def test_reading_stream_equals_the_batch_generator(spark, fleet, tmp_path):
    from fleetpulse.sources.synthetic import reading_stream

    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for _ in range(2):  # two runs of one micro-batch (5 ticks) each, on one checkpoint
        query = (
            reading_stream(spark, fleet, START, 7, ticks_per_batch=5, buckets=4)
            .writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
            .trigger(availableNow=True).start()
        )
        query.awaitTermination()
    got = spark.read.parquet(out)
    expected = generate_readings(fleet, START, 10, 7)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
