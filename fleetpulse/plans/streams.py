"""The streaming jobs run to completion over a folder's landed raw topic.

The raw topic is the ``sensor_messages`` table, read as a file stream; the
enriched and alert topics and the metrics sink are written under a fresh
folder of the shared checkpoint root. Each query takes everything present as
one micro-batch, so results can be compared with the batch jobs.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.model import ENRICHED_COLUMNS, ENRICHED_SCHEMA, READING_COLUMNS
from fleetpulse.session import work_dir
from fleetpulse.sources.messages import valid_readings
from fleetpulse.sources.synthetic import generate_readings, reading_messages
from fleetpulse.sources.tables import table_glob
from fleetpulse.streaming.jobs import (
    CURRENT_COLUMNS,
    DEDUP_COLUMNS,
    Dimensions,
    archive_job,
    count_job,
    current_cars,
    current_state_job,
    dedup_job,
    detect_job,
    enrich_job,
    fused_job,
)
from fleetpulse.streaming.stores import TopicArchive
from fleetpulse.streaming.topics import MetricsSink, Topic, drain, run_to_end


def raw_topic(folder: str) -> Topic:
    """The landed raw sensor topic of a table folder, as a file stream."""
    return Topic(path=table_glob(folder, "sensor_messages"), name="sensor_messages")


@dataclass(frozen=True)
class StagedRun:
    """Folders of one staged run: two topics, a metrics sink, checkpoints."""

    base: str

    @property
    def enriched(self) -> Topic:
        return Topic(path=f"{self.base}/topics/enriched", name="enriched")

    @property
    def alerts(self) -> Topic:
        return Topic(path=f"{self.base}/topics/alerts", name="alerts")

    @property
    def metrics(self) -> MetricsSink:
        return MetricsSink(path=f"{self.base}/metrics")

    def checkpoint(self, stage: str) -> str:
        return f"{self.base}/checkpoints/{stage}"


def decoded(topic: Topic, spark: SparkSession) -> DataFrame:
    """Messages of an enriched or alert topic decoded back to rows."""
    return valid_readings(topic.read(spark), ENRICHED_SCHEMA, keep=()).select(*ENRICHED_COLUMNS)


def start_staged(spark: SparkSession, folder: str, stages: int = 3) -> tuple[StagedRun, list[StreamingQuery]]:
    """Start enrichment, detection and counting at once: one query each, with a
    checkpoint of its own, chained through readable topics."""
    run = StagedRun(work_dir(spark, "staged"))
    dims = Dimensions.from_folder(spark, folder)
    starts = [
        lambda: enrich_job(spark, raw_topic(folder), run.enriched, dims, run.checkpoint("enrich"), available_now=False),
        lambda: detect_job(spark, run.enriched, run.alerts, run.checkpoint("detect"), available_now=False),
        lambda: count_job(spark, run.alerts, run.metrics, run.checkpoint("count"), available_now=False),
    ]
    return run, [start() for start in starts[:stages]]


def run_staged(spark: SparkSession, folder: str, stages: int = 3) -> StagedRun:
    """Run the chained queries until the landed topic has gone through all of them."""
    run, queries = start_staged(spark, folder, stages)
    drain(queries)
    return run


def enrich_sensor_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched readings as published by the streaming enrichment job."""
    return decoded(run_staged(spark, folder, stages=1).enriched, spark)


def detect_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts as published by the streaming detection job."""
    return decoded(run_staged(spark, folder, stages=2).alerts, spark)


def count_alert_windows_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Last update per window of the streaming counter fed by the alert stream."""
    return run_staged(spark, folder).metrics.latest(spark)


def staged_telemetry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Final window metrics of the three chained streaming queries."""
    return run_staged(spark, folder).metrics.latest(spark)


def fused_alert_metrics_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Window metrics of one streaming query from raw messages."""
    base = work_dir(spark, "fused")
    sink = MetricsSink(path=f"{base}/metrics")
    dims = Dimensions.from_folder(spark, folder)
    run_to_end(fused_job(spark, raw_topic(folder), dims, sink, f"{base}/checkpoint"))
    return sink.latest(spark)


def stream_dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated reading stream: each event id once."""
    base = work_dir(spark, "dedup")
    out = f"{base}/readings"
    run_to_end(dedup_job(spark, raw_topic(folder), out, f"{base}/checkpoint"))
    return spark.read.parquet(out).select(*DEDUP_COLUMNS)


def latest_car_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each car's newest reading with its driver and model, from the table that a stream keeps."""
    base = work_dir(spark, "current-cars")
    table = current_cars(f"{base}/table")
    run_to_end(current_state_job(spark, raw_topic(folder), Dimensions.from_folder(spark, folder), table, f"{base}/checkpoint"))
    return table.read(spark).select(*CURRENT_COLUMNS)


def archive_sensor_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The archive of the raw topic: every message once, byte for byte, by broker day."""
    base = work_dir(spark, "archive")
    archive = TopicArchive(f"{base}/archive")
    run_to_end(archive_job(spark, raw_topic(folder), archive, f"{base}/checkpoint"))
    columns = ["broker_date", "topic", "topic_partition", "msg_offset", "broker_time", "msg_key", "msg_value"]
    return archive.read(spark).select(*columns)


# Defaults of the synthetic producer: one minute of readings per car.
PRODUCER_START = datetime(2026, 3, 2, tzinfo=timezone.utc)
PRODUCER_TICKS = 60
PRODUCER_SEED = 42


def produce_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Publish seeded synthetic readings for the folder's fleet on a raw
    topic and return them as decoded from the topic."""
    cars = Dimensions.from_folder(spark, folder).cars
    readings = generate_readings(cars, PRODUCER_START, PRODUCER_TICKS, PRODUCER_SEED)
    topic = Topic(path=f"{work_dir(spark, 'produce')}/topics/raw", name="sensor_messages")
    topic.append(reading_messages(readings))
    return valid_readings(topic.read(spark), keep=()).select(*READING_COLUMNS)


# Jobs of this module, each (spark, folder) -> DataFrame.
JOBS = (
    "enrich_sensor_stream",
    "detect_alert_stream",
    "count_alert_windows_stream",
    "staged_telemetry_run",
    "fused_alert_metrics_stream",
    "stream_dedup_events",
    "latest_car_state",
    "archive_sensor_topic",
    "produce_sensor_readings",
)
