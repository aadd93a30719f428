"""The streaming jobs, each a function that starts one ``StreamingQuery``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.model import (
    DEFAULT_RULES,
    DEFAULT_WINDOW,
    ENRICHED_COLUMNS,
    ENRICHED_SCHEMA,
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
    READING_COLUMNS,
    AlertRules,
    WindowSpec,
)
from fleetpulse.functions.rules import alert_condition, expected_gear
from fleetpulse.operators.detect import detect_alerts
from fleetpulse.operators.enrich import enrich, fleet_dimension
from fleetpulse.operators.windows import alert_metrics_stream
from fleetpulse.sources.messages import encode_messages, valid_readings
from fleetpulse.session import stored
from fleetpulse.sources.tables import read_dimension, read_table
from fleetpulse.streaming.stores import CurrentRows, TopicArchive
from fleetpulse.streaming.topics import MetricsSink, Topic


@dataclass(frozen=True)
class Dimensions:
    """Static dimension snapshots joined to every micro-batch.

    The file lists are fixed when a query starts; to use a new snapshot,
    write it to a new path and restart the query (see ``refresh``).
    """

    cars: DataFrame
    models: DataFrame
    colors: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Dimensions:
        return cls(
            read_table(spark, folder, "cars", ["car_id", "driver_id", "model_id", "color_id"]),
            read_table(spark, folder, "car_models", ["model_id", "car_brand", "car_model"]),
            read_table(spark, folder, "car_colors", ["color_id", "color_name"]),
        )

    @classmethod
    def from_paths(
        cls, spark: SparkSession, cars: str, models: str, colors: str
    ) -> Dimensions:
        return cls(
            read_dimension(spark, cars),
            read_dimension(spark, models),
            read_dimension(spark, colors),
        )


def enrich_job(
    spark: SparkSession,
    raw: Topic,
    out: Topic,
    dims: Dimensions,
    checkpoint: str,
    rules: AlertRules = DEFAULT_RULES,
    available_now: bool = True,
) -> StreamingQuery:
    """Decode the raw stream, drop messages without an event id, join the
    dimensions and append the enriched readings as keyed JSON messages."""
    readings = valid_readings(raw.read_stream(spark), keep=())
    enriched = enrich(readings, dims.cars, dims.models, dims.colors, rules)
    return out.write_stream(encode_messages(enriched, "car_id"), checkpoint, available_now)


def detect_job(
    spark: SparkSession,
    enriched: Topic,
    out: Topic,
    checkpoint: str,
    rules: AlertRules = DEFAULT_RULES,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep enriched readings that break a rule (trusting the carried
    ``expected_gear``) and append them as keyed JSON alerts."""
    readings = valid_readings(enriched.read_stream(spark), ENRICHED_SCHEMA, keep=())
    return out.write_stream(
        encode_messages(detect_alerts(readings, rules), "car_id"), checkpoint, available_now
    )


def count_job(
    spark: SparkSession,
    alerts: Topic,
    sink: MetricsSink,
    checkpoint: str,
    spec: WindowSpec = DEFAULT_WINDOW,
    available_now: bool = True,
) -> StreamingQuery:
    """Window measures of the alert stream in update mode; only alerts move
    the watermark because the counter reads nothing else."""
    readings = valid_readings(alerts.read_stream(spark), ENRICHED_SCHEMA, keep=())
    return sink.write_stream(alert_metrics_stream(readings, spec), checkpoint, available_now)


def fused_job(
    spark: SparkSession,
    raw: Topic,
    dims: Dimensions,
    sink: MetricsSink,
    checkpoint: str,
    rules: AlertRules = DEFAULT_RULES,
    spec: WindowSpec = DEFAULT_WINDOW,
    available_now: bool = True,
) -> StreamingQuery:
    """Raw messages to window measures in one query. The watermark is
    declared after the alert filter, so readings that are not alerts never
    move it; Catalyst pushes the filter below the dimension join."""
    readings = valid_readings(raw.read_stream(spark), keep=())
    alerts = detect_alerts(enrich(readings, dims.cars, dims.models, dims.colors, rules), rules)
    return sink.write_stream(alert_metrics_stream(alerts, spec), checkpoint, available_now)


def per_car_count_job(
    spark: SparkSession,
    raw: Topic,
    dims: Dimensions,
    sink: MetricsSink,
    checkpoint: str,
    rules: AlertRules = DEFAULT_RULES,
    length: str = "15 minutes",
    delay: str = "1 minute",
    available_now: bool = True,
) -> StreamingQuery:
    """Alerts and top speed per car and tumbling window, in update mode.

    State is kept per (car, window) in the checkpoint and dropped once the
    watermark passes the window's end; for large fleets use the RocksDB
    state store provider.
    """
    readings = valid_readings(raw.read_stream(spark), keep=())
    alerts = detect_alerts(enrich(readings, dims.cars, dims.models, dims.colors, rules), rules)
    counts = (
        alerts.withWatermark("event_time", delay)
        .groupBy("car_id", F.window("event_time", length).alias("window"))
        .agg(F.count(F.lit(1)).alias("alerts"), F.max("speed").alias("maximum_speed"))
        .select(
            "car_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "alerts",
            "maximum_speed",
        )
    )
    return sink.write_stream(counts, checkpoint, available_now)


def sessions_job(
    spark: SparkSession,
    raw: Topic,
    dims: Dimensions,
    sink: MetricsSink,
    checkpoint: str,
    gap: str = "5 minutes",
    delay: str = "1 minute",
    rules: AlertRules = DEFAULT_RULES,
    available_now: bool = True,
) -> StreamingQuery:
    """Driving sessions per car as a stream: Spark's session windows close a
    session after ``gap`` of silence (its end is the last reading plus the
    gap). Sessions are emitted once, in append mode, when the watermark
    passes their end, so the sink holds final rows only.

    The state of a car covers only its open sessions, so even the busiest
    car costs one state entry per open session.
    """
    readings = valid_readings(raw.read_stream(spark), keep=())
    enriched = enrich(readings, dims.cars, dims.models, dims.colors, rules)
    sessions = (
        enriched.withWatermark("event_time", delay)
        .groupBy("car_id", F.session_window("event_time", gap).alias("session"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(alert_condition(rules)).alias("alerts"),
            F.max("speed").alias("maximum_speed"),
        )
        .select(
            "car_id",
            F.col("session.start").alias("session_start"),
            F.col("session.end").alias("session_end"),
            "readings",
            "alerts",
            "maximum_speed",
        )
    )
    return sink.write_stream(sessions, checkpoint, available_now, output_mode="append")


DEDUP_COLUMNS = [*READING_COLUMNS, "broker_time"]


def dedup_job(
    spark: SparkSession,
    raw: Topic,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each event id once to ``out_path``: of the micro-batch that first
    brings it, the first delivery (earliest broker time, partition, offset).

    The ids seen are the query's state, so they are kept in its checkpoint and a
    restart never emits one twice. A row is emitted only in the micro-batch whose time is that of
    the id's first one; a replayed micro-batch has the same time and replaces its own folder.
    """
    readings = valid_readings(raw.read_stream(spark)).withColumn("batch_time", F.current_timestamp())
    row = F.struct(*[name for name in DEDUP_COLUMNS if name != "event_id"])
    order = F.struct("broker_time", "topic_partition", "msg_offset")
    ids = readings.groupBy("event_id").agg(
        F.min_by(row, order).alias("row"), F.min("batch_time").alias("since")
    )
    new = ids.where(F.col("since") == F.current_timestamp()).select("event_id", "row.*").select(*DEDUP_COLUMNS)
    return MetricsSink(path=out_path).write_stream(new, checkpoint, available_now)


CURRENT_COLUMNS = [*ENRICHED_COLUMNS, "is_alert"]
CURRENT_SCHEMA = T.StructType(
    [
        *ENRICHED_SCHEMA.fields,
        T.StructField("is_alert", T.BooleanType()),
        *[field for field in MESSAGE_SCHEMA.fields if field.name in POSITION_COLUMNS],
    ]
)


def current_cars(path: str) -> CurrentRows:
    """The table of current cars at ``path``: the latest event time counts, then the latest delivery."""
    return CurrentRows(path, CURRENT_SCHEMA, "car_id", ("event_time", "broker_time", "topic_partition", "msg_offset"))


def current_state_job(
    spark: SparkSession,
    raw: Topic,
    dims: Dimensions,
    table: CurrentRows,
    checkpoint: str,
    rules: AlertRules = DEFAULT_RULES,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each car's newest enriched reading in ``table``, with ``is_alert``.

    Of a micro-batch, only the newest reading of a car is looked up in the dimensions.
    """
    readings = valid_readings(raw.read_stream(spark)).where("car_id is not null and event_time is not null")
    fleet = fleet_dimension(dims.cars, dims.models, dims.colors).dropDuplicates(["car_id"])
    fleet = stored(fleet, "fleet")

    def looked_up(newest: DataFrame) -> DataFrame:
        rows = newest.join(fleet, "car_id").withColumn("expected_gear", expected_gear("speed", rules.kmh_per_gear))
        return rows.withColumn("is_alert", F.coalesce(alert_condition(rules), F.lit(False)))

    return table.write_stream(readings, checkpoint, looked_up, available_now)


def archive_job(
    spark: SparkSession, raw: Topic, archive: TopicArchive, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Archive every message of ``raw`` once, as it is, by broker day."""
    return archive.write_stream(raw.read_stream(spark), checkpoint, available_now)
