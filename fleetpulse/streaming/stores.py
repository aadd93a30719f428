"""Tables that streams keep up to date: current rows per key, and a topic's archive.

Both write what a micro-batch changes under its id and read only what earlier
ones left. So a micro-batch that is replayed after a failure replaces its own
rows and changes nothing else. A table belongs to one checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.timebuckets import utc_date
from fleetpulse.model import MESSAGE_SCHEMA


def _started(rows: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool):
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


@dataclass(frozen=True)
class CurrentRows:
    """One current row per ``key``: the greatest by ``order``, whenever it arrives.

    Each micro-batch writes the whole table anew, as large as there are keys.
    """

    path: str
    schema: T.StructType
    key: str
    order: tuple[str, ...]

    def newest(self, rows: DataFrame) -> DataFrame:
        """The current row of each key among ``rows``, with all columns."""
        columns = [name for name in rows.columns if name != self.key]
        found = rows.groupBy(self.key).agg(F.max_by(F.struct(*columns), F.struct(*self.order)).alias("row"))
        return found.select(self.key, "row.*").select(*rows.columns)

    def _version(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def write_stream(
        self,
        rows: DataFrame,
        checkpoint: str,
        finish: Callable[[DataFrame], DataFrame] = lambda newest: newest,
        available_now: bool = True,
    ) -> StreamingQuery:
        """Take in ``rows``. ``finish`` turns the newest of a micro-batch into rows of the table."""
        rows.sparkSession.createDataFrame([], self.schema).write.mode("overwrite").parquet(self._version(-1))

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            before = batch.sparkSession.read.schema(self.schema).parquet(self._version(batch_id - 1))
            added = finish(self.newest(batch)).select(*self.schema.names)
            self.newest(before.union(added)).write.mode("overwrite").parquet(self._version(batch_id))

        return _started(rows, write_batch, checkpoint, available_now)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as the last micro-batch left it."""
        versions = spark.read.schema(self.schema).parquet(self.path)
        last = versions.agg(F.max("batch_id")).first()[0]
        return versions.where(F.col("batch_id").eqNullSafe(last)).drop("batch_id")


#: Offsets of one topic partition whose archived ranges are looked up together.
OFFSETS = 1 << 16
POSITION = ["topic_partition", "msg_offset"]
_RANGES = "topic_partition int, block long, first long, last long"


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges (topic_partition, block, first, last) with those joined that touch or overlap."""
    block = Window.partitionBy("topic_partition", "block").orderBy("first")
    reached = F.max("last").over(block.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.coalesce(F.col("first") > reached + 1, F.lit(True)), F.col("first"))
    ranges = ranges.withColumn("opens", opens).withColumn("opens", F.last("opens", ignorenulls=True).over(block))
    merged = ranges.groupBy("topic_partition", "block", "opens").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return merged.drop("opens")


@dataclass(frozen=True)
class TopicArchive:
    """Messages by broker day, each broker position once, however often it is delivered.

    An index of archived offset ranges tells what is new. A topic without gaps
    needs one range for each ``OFFSETS`` positions.
    """

    path: str

    @property
    def messages(self) -> str:
        return f"{self.path}/messages"

    def _index(self, batch_id: int) -> str:
        return f"{self.path}/offset-ranges/batch_id={batch_id}"

    def write_stream(self, messages: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        session = messages.sparkSession
        session.createDataFrame([], _RANGES).write.mode("overwrite").parquet(self._index(-1))
        session.createDataFrame([], MESSAGE_SCHEMA).write.mode("append").parquet(self.messages)
        block = F.floor(F.col("msg_offset") / OFFSETS).alias("block")

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            known = spark.read.schema(_RANGES).parquet(self._index(batch_id - 1))
            rows = batch.dropDuplicates(POSITION).select("*", block).alias("m")
            same = F.expr("m.topic_partition = k.topic_partition and m.block = k.block and m.msg_offset between k.first and k.last")
            new = rows.join(known.alias("k"), same, "left_anti").drop("block")
            new = new.select(*MESSAGE_SCHEMA.names, utc_date("broker_time").alias("broker_date"), F.lit(batch_id).alias("batch_id"))
            days = new.write.partitionBy("broker_date", "batch_id").option("partitionOverwriteMode", "dynamic")
            days.mode("overwrite").parquet(self.messages)
            own = batch.select("topic_partition", block, F.col("msg_offset").alias("first"), F.col("msg_offset").alias("last"))
            merged_ranges(known.union(own)).write.mode("overwrite").parquet(self._index(batch_id))

        return _started(messages, write_batch, checkpoint, available_now)

    def read(self, spark: SparkSession) -> DataFrame:
        """The archived messages with their ``broker_date``."""
        schema = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("broker_date", T.DateType())])
        return spark.read.schema(schema).parquet(self.messages).select(schema.names)
