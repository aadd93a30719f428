"""Message topics and the window-metrics sink.

A ``Topic`` is either a Kafka topic or, where no broker is available, a
folder of Parquet files with the landing-table columns (``msg_key``,
``msg_value``, ``topic``, ``topic_partition``, ``msg_offset``,
``broker_time``). The file form is exactly-once: the Parquet sink commits
files through its ``_spark_metadata`` log, and the file source of the next
stage reads only committed files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.model import MESSAGE_SCHEMA

# Kafka's source columns and their names in the landing table.
KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "topic": "topic",
    "partition": "topic_partition",
    "offset": "msg_offset",
    "timestamp": "broker_time",
}


@dataclass(frozen=True)
class Topic:
    """A keyed message stream.

    ``path``: folder of Parquet message files (offline form).
    ``bootstrap_servers`` and ``name``: a Kafka topic.
    ``options``: extra source options (``maxFilesPerTrigger``,
    ``maxOffsetsPerTrigger``, ``pathGlobFilter``, ``startingOffsets`` ...).
    """

    path: str | None = None
    name: str = "messages"
    bootstrap_servers: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None

    def kafka_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers or "", "subscribe": self.name}

    def read_stream(self, spark: SparkSession) -> DataFrame:
        if self.is_kafka:
            raw = (
                spark.readStream.format("kafka")
                .options(**self.kafka_options())
                .options(**self.options)
                .load()
            )
            return raw.select(*[F.col(k).alias(v) for k, v in KAFKA_COLUMNS.items()])
        return (
            spark.readStream.format("parquet")
            .schema(MESSAGE_SCHEMA)
            .options(**self.options)
            .load(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """The topic's messages as a batch table."""
        if self.is_kafka:
            raw = spark.read.format("kafka").options(**self.kafka_options()).load()
            return raw.select(*[F.col(k).alias(v) for k, v in KAFKA_COLUMNS.items()])
        return spark.read.schema(MESSAGE_SCHEMA).options(**self.options).parquet(self.path)

    def _payload(self, messages: DataFrame) -> DataFrame:
        key = F.col("msg_key").cast("binary")
        value = F.col("msg_value").cast("binary")
        if self.is_kafka:
            return messages.select(key.alias("key"), value.alias("value"))
        return messages.select(
            key.alias("msg_key"),
            value.alias("msg_value"),
            F.lit(self.name).alias("topic"),
            F.lit(None).cast("int").alias("topic_partition"),
            F.lit(None).cast("long").alias("msg_offset"),
            F.current_timestamp().alias("broker_time"),
        )

    def write_stream(
        self, messages: DataFrame, checkpoint: str, available_now: bool = True
    ) -> StreamingQuery:
        """Append keyed messages (``msg_key``, ``msg_value``) to the topic."""
        writer = self._payload(messages).writeStream.outputMode("append").option(
            "checkpointLocation", checkpoint
        )
        if self.is_kafka:
            writer = writer.format("kafka").options(
                **{"kafka.bootstrap.servers": self.bootstrap_servers, "topic": self.name}
            )
        else:
            writer = writer.format("parquet").option("path", self.path)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def append(self, messages: DataFrame) -> None:
        """Batch-append keyed messages to the topic."""
        payload = self._payload(messages)
        if self.is_kafka:
            payload.write.format("kafka").options(
                **{"kafka.bootstrap.servers": self.bootstrap_servers, "topic": self.name}
            ).save()
        else:
            payload.write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class MetricsSink:
    """Where an update-mode counter writes its window rows.

    Each micro-batch is written under its batch id, replacing what an
    interrupted attempt of the same batch left, so replays after a failure
    are idempotent. ``console=True`` prints the rows instead (up to 100 per
    batch, untruncated), as an operator console would.
    """

    path: str | None = None
    console: bool = False

    def write_stream(
        self,
        metrics: DataFrame,
        checkpoint: str,
        available_now: bool = True,
        output_mode: str = "update",
    ) -> StreamingQuery:
        writer = metrics.writeStream.outputMode(output_mode).option(
            "checkpointLocation", checkpoint
        )
        if self.console:
            writer = writer.format("console").option("truncate", "false").option("numRows", "100")
        else:
            path = self.path
            # An empty marker batch keeps the sink readable (with its schema)
            # even when no micro-batch has emitted a row yet.
            session = metrics.sparkSession
            session.createDataFrame([], metrics.schema).write.mode("overwrite").parquet(
                f"{path}/batch_id=-1"
            )

            def write_batch(batch: DataFrame, batch_id: int) -> None:
                batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

            writer = writer.foreachBatch(write_batch)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def updates(self, spark: SparkSession) -> DataFrame:
        """Every emitted row with its ``batch_id``."""
        return spark.read.parquet(self.path)

    def latest(self, spark: SparkSession, key: tuple[str, ...] = ("window_start",)) -> DataFrame:
        """The last emitted row per key: update rows replace earlier ones."""
        rows = self.updates(spark)
        cols = [c for c in rows.columns if c != "batch_id" and c not in key]
        latest = rows.groupBy(*key).agg(
            F.max_by(F.struct(*[F.col(c) for c in cols]), "batch_id").alias("row")
        )
        return latest.select(*key, *[F.col(f"row.{c}").alias(c) for c in cols])


def drain(queries: list[StreamingQuery]) -> None:
    """Let running queries, each fed by the one before, take all input there is; then stop them.

    A query is asked only after the one that feeds it has nothing left. They are
    stopped in the same order, also if one fails.
    """
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
    return query
