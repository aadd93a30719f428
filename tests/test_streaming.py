"""Streaming jobs over file topics: micro-batches, restarts, deduplication."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetpulse.model import MESSAGE_SCHEMA, WindowSpec
from fleetpulse.operators.lateness import broker_minute, late_alert_metrics, late_keyed_counts, update_log
from fleetpulse.plans.inputs import TelemetryTables
from fleetpulse.plans import streams
from fleetpulse.sources.tables import read_table
from fleetpulse.streaming.jobs import (
    Dimensions,
    archive_job,
    current_cars,
    current_state_job,
    dedup_job,
    fused_job,
    per_car_count_job,
)
from fleetpulse.streaming.stores import TopicArchive, merged_ranges
from fleetpulse.streaming.topics import MetricsSink, Topic, drain, run_to_end
from tests.compare import assert_same_rows

UTC = dt.timezone.utc


def land_by_minute(spark, messages, path, minutes):
    """Write one file per broker-time minute, in time order."""
    for m in minutes:
        part = messages.where(broker_minute() == F.lit(m))
        part.coalesce(1).write.mode("append").parquet(path)


HOURS = 3


@pytest.fixture(scope="module")
def minute_landing(spark, data_dir):
    """The first hours of the sf0.001 raw topic landed as one file per broker minute."""
    folder = f"{data_dir}/sf0.001"
    messages = read_table(spark, folder, "sensor_messages")
    start = messages.agg(F.min(broker_minute())).first()[0]
    end = F.lit(start + dt.timedelta(hours=HOURS))
    minutes = [r[0] for r in messages.select(broker_minute().alias("m")).distinct()
               .where(F.col("m") < end).orderBy("m").collect()]
    path = tempfile.mkdtemp(prefix="fleetpulse-landing-")
    land_by_minute(spark, messages.where(broker_minute() < end), path, minutes)
    alerts = TelemetryTables(spark, folder).alerts(keep=("broker_time",)).where(broker_minute() < end)
    return folder, Topic(path=path, options={"maxFilesPerTrigger": "1"}), alerts, minutes


def test_fused_stream_per_minute_batches_equal_the_watermark_outcome(spark, minute_landing, scratch):
    folder, landing, alerts, minutes = minute_landing
    sink = MetricsSink(path=f"{scratch}/metrics")
    run_to_end(fused_job(spark, landing, Dimensions.from_folder(spark, folder), sink, f"{scratch}/ckpt"))
    expected = late_alert_metrics(alerts, broker_minute()).toPandas()
    assert len(expected) > 0
    assert_same_rows(sink.latest(spark).toPandas(), expected, "per-minute stream")

    # Every emitted update equals the declarative update log, batch by batch.
    batch_minute = {i: m for i, m in enumerate(minutes)}
    updates = sink.updates(spark).toPandas()
    updates["batch_minute"] = updates.batch_id.map(batch_minute)
    log = update_log(alerts, broker_minute()).toPandas()
    assert_same_rows(updates.drop(columns=["batch_id"]), log, "update log")


def test_per_car_stream_equals_the_keyed_watermark_outcome(spark, minute_landing, scratch):
    folder, landing, alerts, _ = minute_landing
    sink = MetricsSink(path=f"{scratch}/metrics")
    run_to_end(per_car_count_job(spark, landing, Dimensions.from_folder(spark, folder), sink, f"{scratch}/ckpt"))
    got = sink.latest(spark, key=("car_id", "window_start")).toPandas()
    spec = WindowSpec("15 minutes", "15 minutes")
    expected = late_keyed_counts(alerts, broker_minute(), spec, "car_id").toPandas()
    assert_same_rows(got, expected, "per-car stream")


def test_staged_run_equals_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    from fleetpulse.plans.core import alert_metrics_batch, detect_alerts

    run = streams.run_staged(spark, folder)
    assert_same_rows(run.metrics.latest(spark).toPandas(), alert_metrics_batch(spark, folder).toPandas(), "staged")
    alerts = detect_alerts(spark, folder).withColumn("event_time", F.date_trunc("millisecond", "event_time"))
    assert_same_rows(streams.decoded(run.alerts, spark).toPandas(), alerts.toPandas(), "alert topic")


def test_the_stages_run_at_once_and_pass_new_messages_on(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    for name in ("cars", "car_models", "car_colors"):
        read_table(spark, folder, name).write.parquet(f"{scratch}/{name}.parquet")
    messages = read_table(spark, folder, "sensor_messages")
    early = F.pmod("msg_offset", F.lit(2)) == 0
    messages.where(early).write.parquet(f"{scratch}/sensor_messages.parquet")
    run, queries = streams.start_staged(spark, scratch)
    try:
        for query in queries:
            query.processAllAvailable()
        assert [query.isActive for query in queries] == [True] * 3
        first = streams.decoded(run.alerts, spark).count()
        messages.where(~early).write.mode("append").parquet(f"{scratch}/sensor_messages.parquet")
    finally:
        drain(queries)
    assert not any(query.isActive for query in queries)
    total = TelemetryTables(spark, folder).alerts().count()
    assert 0 < first < total == streams.decoded(run.alerts, spark).count()


def made_up_messages(spark, rows):
    """Made-up raw messages: (event_id, speed, partition, offset, broker second)."""
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    data = [
        (b"1000001",
         ('{"event_id":"%s","event_time":"2026-03-02T00:00:00+00:00","car_id":1000001,"speed":%d,"rpm":1,"gear":1}'
          % (e, s)).encode(),
         "raw", p, o, base + dt.timedelta(seconds=b))
        for e, s, p, o, b in rows
    ]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def test_dedup_stream_keeps_first_delivery_across_restarts(spark, scratch):
    landing = Topic(path=f"{scratch}/landing")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    first = [("a", 10, 1, 5, 3), ("a", 11, 0, 9, 3), ("b", 20, 0, 1, 1), ("a", 12, 0, 2, 9)]
    made_up_messages(spark, first).write.mode("append").parquet(landing.path)
    run_to_end(dedup_job(spark, landing, out, ckpt))
    second = [("a", 13, 0, 1, 0), ("b", 21, 0, 0, 0), ("c", 30, 2, 7, 20), ("c", 31, 1, 7, 20)]
    made_up_messages(spark, second).write.mode("append").parquet(landing.path)
    run_to_end(dedup_job(spark, landing, out, ckpt))
    got = {r.event_id: r.speed for r in spark.read.parquet(out).collect()}
    # 'a' keeps broker second 3, partition 0 (speed 11); later batches never re-emit an id.
    assert got == {"a": 11, "b": 20, "c": 31}
    assert spark.read.parquet(out).count() == 3


def test_current_rows_ignore_late_and_repeated_readings(spark, data_dir, scratch):
    """Made-up readings of one car, in three micro-batches over a restart."""
    car = streams.latest_car_state(spark, f"{data_dir}/sf0.001").first().car_id
    dims = Dimensions.from_folder(spark, f"{data_dir}/sf0.001")
    landing, table = Topic(path=f"{scratch}/landing"), current_cars(f"{scratch}/table")

    def arrive(minute, speed, offset):
        body = '{"event_id":"e","event_time":"2026-03-02T00:%02d:00Z","car_id":%d%s,"rpm":1,"gear":1}'
        body = body % (minute, car, "" if speed is None else f',"speed":{speed}')
        at = dt.datetime(2026, 3, 3, tzinfo=UTC)
        spark.createDataFrame([(b"x", body.encode(), "raw", 0, offset, at)], MESSAGE_SCHEMA).write.mode("append").parquet(landing.path)
        run_to_end(current_state_job(spark, landing, dims, table, f"{scratch}/ckpt"))
        return [(r.event_time.minute, r.speed, r.is_alert) for r in table.read(spark).collect()]

    assert arrive(5, 130, 1) == [(5, 130, True)]
    assert arrive(4, 20, 2) == [(5, 130, True)]
    assert arrive(5, 30, 0) == [(5, 130, True)]
    assert arrive(6, None, 3) == [(6, None, False)]


def test_archive_takes_each_position_once_across_restarts(spark, data_dir, scratch):
    messages = read_table(spark, f"{data_dir}/odd", "sensor_messages")
    landing, archive = Topic(path=f"{scratch}/landing"), TopicArchive(f"{scratch}/archive")
    some = F.pmod("msg_offset", F.lit(3)) == 0
    for part in (messages.where(some), messages.where(~some), messages):
        part.write.mode("append").parquet(landing.path)
        run_to_end(archive_job(spark, landing, archive, f"{scratch}/ckpt"))
    again = TopicArchive(f"{scratch}/again")
    run_to_end(archive_job(spark, Topic(path=f"{archive.messages}/*/*"), again, f"{scratch}/ckpt2"))
    once = messages.dropDuplicates(["topic_partition", "msg_offset"]).toPandas()
    for kept in (archive, again):
        assert_same_rows(kept.read(spark).toPandas(), once, "archive")


def test_offset_ranges_merge(spark):
    ranges = [(0, 0, 5, 7), (0, 0, 1, 1), (0, 0, 2, 3), (0, 0, 6, 6), (1, 0, 4, 4), (0, 1, 8, 9)]
    merged = merged_ranges(spark.createDataFrame(ranges, "topic_partition int, block long, first long, last long"))
    assert {tuple(r) for r in merged.collect()} == {(0, 0, 1, 3), (0, 0, 5, 7), (1, 0, 4, 4), (0, 1, 8, 9)}


def test_kafka_topic_options_and_columns():
    from fleetpulse.streaming.topics import KAFKA_COLUMNS

    topic = Topic(bootstrap_servers="broker-1:9092,broker-2:9092", name="sensor-readings",
                  options={"startingOffsets": "earliest", "maxOffsetsPerTrigger": "100000"})
    assert topic.is_kafka
    assert topic.kafka_options() == {"kafka.bootstrap.servers": "broker-1:9092,broker-2:9092",
                                     "subscribe": "sensor-readings"}
    assert set(KAFKA_COLUMNS.values()) == set(MESSAGE_SCHEMA.names)
    assert not Topic(path="/landing").is_kafka


def test_metrics_sink_is_readable_when_nothing_was_emitted(spark, data_dir, scratch):
    from fleetpulse.sources.tables import read_table as read

    landing = Topic(path=f"{scratch}/landing")
    read(spark, f"{data_dir}/sf0.001", "sensor_messages").limit(0).write.parquet(landing.path)
    sink = MetricsSink(path=f"{scratch}/metrics")
    run_to_end(fused_job(spark, landing, Dimensions.from_folder(spark, f"{data_dir}/sf0.001"), sink, f"{scratch}/ckpt"))
    latest = sink.latest(spark)
    assert latest.count() == 0 and "num_of_rows" in latest.columns


def test_raw_topic_reads_a_table_stored_as_a_directory(spark, data_dir, scratch):
    from fleetpulse.plans.streams import raw_topic
    from fleetpulse.sources.tables import read_table as read

    messages = read(spark, f"{data_dir}/sf0.001", "sensor_messages")
    messages.repartition(3).write.parquet(f"{scratch}/sensor_messages.parquet")
    out = Topic(path=f"{scratch}/copy")
    run_to_end(out.write_stream(
        raw_topic(scratch).read_stream(spark).selectExpr("CAST(msg_key AS STRING) msg_key", "CAST(msg_value AS STRING) msg_value"),
        f"{scratch}/ckpt"))
    assert out.read(spark).count() == messages.count()


def test_console_metrics_sink_runs(spark, data_dir, scratch):
    from fleetpulse.plans.streams import raw_topic

    folder = f"{data_dir}/sf0.001"
    query = fused_job(spark, raw_topic(folder), Dimensions.from_folder(spark, folder),
                      MetricsSink(console=True), f"{scratch}/ckpt")
    run_to_end(query)
    assert query.lastProgress is not None


def test_dedup_stream_of_an_empty_topic_is_empty(spark, data_dir, scratch):
    landing = Topic(path=f"{scratch}/landing")
    read_table(spark, f"{data_dir}/sf0.001", "sensor_messages").limit(0).write.parquet(landing.path)
    run_to_end(dedup_job(spark, landing, f"{scratch}/out", f"{scratch}/ckpt"))
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == 0 and "event_id" in out.columns


def test_refreshed_fleet_applies_to_later_readings_only(spark, data_dir, scratch):
    from fleetpulse.model import ENRICHED_SCHEMA
    from fleetpulse.sources.messages import valid_readings
    from fleetpulse.streaming.refresh import EnrichmentStream, publish_snapshot

    folder = f"{data_dir}/sf0.001"
    messages = read_table(spark, folder, "sensor_messages")
    middle = messages.select(F.percentile(F.unix_micros("broker_time"), 0.5)).first()[0]
    first = messages.where(F.unix_micros("broker_time") < middle)
    later = messages.where(F.unix_micros("broker_time") >= middle)
    dims = Dimensions.from_folder(spark, folder)
    landing = Topic(path=f"{scratch}/landing")
    out = Topic(path=f"{scratch}/enriched")
    cars_root = f"{scratch}/cars"
    stream = EnrichmentStream(
        spark, landing, out, f"{scratch}/ckpt",
        Dimensions(spark.read.parquet(publish_snapshot(dims.cars, cars_root)), dims.models, dims.colors),
        cars_root=cars_root,
    )
    first.write.parquet(landing.path)
    stream.run_available()
    # The new snapshot moves every car to one catalogue model.
    model = dims.models.orderBy("model_id").first()
    stream.refresh_cars(dims.cars.withColumn("model_id", F.lit(model.model_id)))
    later.write.mode("append").parquet(landing.path)
    stream.run_available()

    enriched = valid_readings(out.read(spark), ENRICHED_SCHEMA, keep=())
    first_ids = valid_readings(first, keep=()).select("event_id")
    later_ids = valid_readings(later, keep=()).select("event_id")
    # Ids delivered on both sides of the cut (retries) belong to neither group.
    after = enriched.join(later_ids.join(first_ids, "event_id", "left_anti"), "event_id", "left_semi")
    before = enriched.join(first_ids.join(later_ids, "event_id", "left_anti"), "event_id", "left_semi")
    assert after.count() > 0 and before.count() > 0
    assert after.where(F.col("model_name").eqNullSafe(F.lit(model.car_model))).count() == after.count()
    assert before.where(~F.col("model_name").eqNullSafe(F.lit(model.car_model))).count() > 0
