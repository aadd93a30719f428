"""Decoding, rejection and encoding of keyed JSON messages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetpulse.model import ENRICHED_SCHEMA, MESSAGE_SCHEMA
from fleetpulse.plans.core import invalid_messages
from fleetpulse.sources.messages import decode_messages, encode_messages, valid_readings

UTC = dt.timezone.utc


def messages(spark, bodies):
    rows = [
        (b"1000001", None if b is None else b.encode("utf-8"), "raw", 0, i, dt.datetime(2024, 1, 1, tzinfo=UTC))
        for i, b in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


DROPPED = ["not json", "", None, '{"event_id":"a","speed":1', '[{"event_id":"a"}]', '{"speed":130}',
           '{"EVENT_ID":"a"}', "null", "true", '{"event_id":null}']


@pytest.mark.parametrize("body", DROPPED)
def test_bodies_without_an_event_are_dropped(spark, body):
    assert valid_readings(messages(spark, [body])).count() == 0


def one(spark, body):
    rows = valid_readings(messages(spark, [body])).collect()
    assert len(rows) == 1
    return rows[0]


def test_empty_id_and_numeric_id_are_kept(spark):
    assert one(spark, '{"event_id":""}').event_id == ""
    assert one(spark, '{"event_id":5,"x":1}').event_id == "5"
    assert one(spark, '{"x":{"y":1}, "event_id": 12.50}').event_id == "12.50"
    assert one(spark, '{"event_id":"12.5"}').event_id == "12.5"


@pytest.mark.parametrize("speed", ['"fast"', '"60"', "60.5", "3000000000", "null"])
def test_bad_speed_is_null_and_other_fields_stay(spark, speed):
    r = one(spark, '{"event_id":"a","speed":%s,"rpm":100,"gear":3,"car_id":1234567}' % speed)
    assert r.speed is None and r.rpm == 100 and r.gear == 3 and r.car_id == 1234567


def test_negative_speed_is_kept(spark):
    assert one(spark, '{"event_id":"a","speed":-5}').speed == -5


@pytest.mark.parametrize(
    "text,expected",
    [
        ('"bad"', None),
        ('""', None),
        ('"10:15:30"', None),
        ('"2026"', None),
        ('"2026-03-02"', None),
        ('"2026-03-02T10:15:30 Europe/Berlin"', None),
        ('"1704067200"', None),
        ("7760000000000", None),
        ("1704067200.5", None),
        ('"2026-02-30T25:61:00+00:00"', None),
        ('"2024-01-01T02:00:00+02:00"', dt.datetime(2024, 1, 1)),
        ("1704067200", dt.datetime(2024, 1, 1)),
        ('"2024-01-01 00:00:00"', dt.datetime(2024, 1, 1)),
        ('"2024-01-01T00:00:00.123999+00:00"', dt.datetime(2024, 1, 1, 0, 0, 0, 123999)),
    ],
)
def test_event_time_forms(spark, text, expected):
    assert one(spark, '{"event_id":"a","event_time":%s}' % text).event_time == expected


def test_times_without_offset_are_utc_whatever_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = valid_readings(messages(spark, ['{"event_id":"a","event_time":"2024-01-01 00:00:00"}']))
        micros = r.select(F.unix_micros("event_time")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert micros == 1704067200 * 1_000_000


def test_rejected_and_accepted_split_the_input(spark):
    bodies = DROPPED + ['{"event_id":"a"}', '{"event_id":"b","speed":"x"}']
    df = messages(spark, bodies)
    rejected = invalid_messages(df).collect()
    assert len(rejected) + valid_readings(df).count() == len(bodies)
    reasons = {r.msg_offset: r.reason for r in rejected}
    assert reasons[2] == "null_value"
    assert reasons[0] == reasons[1] == reasons[3] == reasons[4] == reasons[7] == "not_object"
    assert reasons[5] == reasons[6] == reasons[9] == "missing_event_id"


@pytest.mark.parametrize(
    "body",
    [
        '{"event_id":"a"},"x":1',
        '{"event_id":"a"},"end":1} trailing',
        '5,"body":{"event_id":"z"}',
        '{"event_id":"a"},{"event_id":"b"}',
        '{"event_id":"a"} x','{"event_id":"a"}{"event_id":"b"}', "{'event_id':'a'}",
        '{"event_id":"a"',
    ],
)
def test_only_one_complete_object_is_a_message(spark, body):
    df = messages(spark, [body])
    assert valid_readings(df).isEmpty()
    assert [r.reason for r in invalid_messages(df).collect()] == ["not_object"]


def test_encode_then_decode_returns_the_row_cut_to_milliseconds(spark):
    rows = [
        ("e1", dt.datetime(2024, 1, 1, 0, 0, 0, 123999), 1000001, 50, 1000, 2, 100000001,
         "Öster", ' Tempra "GT"\t', "Grey ", 2),
        ("e2", None, 1000002, None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, ENRICHED_SCHEMA)
    encoded = encode_messages(df, "car_id")
    assert [r.msg_key for r in encoded.collect()] == ["1000001", "1000002"]
    back = valid_readings(encoded, ENRICHED_SCHEMA, keep=()).collect()
    assert back[0].event_time == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)
    assert back[0].model_name == ' Tempra "GT"\t' and back[0].color_name == "Grey "
    assert back[1].asDict() == {**dict(zip(ENRICHED_SCHEMA.names, rows[1]))}
    assert '"speed"' not in encoded.collect()[1].msg_value  # null fields are left out


def test_decode_parses_each_body_once(spark, capsys):
    decode_messages(messages(spark, ['{"event_id":"a"}'])).where("speed > 1").explain()
    plan = capsys.readouterr().out
    assert plan.count("from_json") == 1


def test_encoded_enrichment_job_round_trips(spark, data_dir):
    from fleetpulse.plans.core import encode_enriched_messages, enrich_readings

    folder = f"{data_dir}/odd"
    encoded = encode_enriched_messages(spark, folder)
    back = valid_readings(encoded, ENRICHED_SCHEMA, keep=())
    expected = enrich_readings(spark, folder).withColumn(
        "event_time", F.date_trunc("millisecond", "event_time")
    )
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    keys = encoded.select("msg_key", F.get_json_object("msg_value", "$.car_id").alias("body_car"))
    assert keys.where(~F.col("msg_key").eqNullSafe(F.col("body_car"))).count() == 0
