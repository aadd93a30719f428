"""Seeded synthetic sensor readings for a fleet.

Every value is a hash of (seed, car, tick, field), so the rows do not
depend on partitioning or on which executor makes them, and each car's
ticks are generated by the task that holds the car.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.model import READING_COLUMNS
from fleetpulse.sources.messages import encode_messages

# Value ranges of generated readings (inclusive).
SPEED_RANGE = (0, 200)
RPM_RANGE = (0, 8000)
GEAR_RANGE = (1, 7)

# Producer time format: microseconds and a numeric UTC offset.
PRODUCER_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def _uniform(seed: int, field: str, lo: int, hi: int) -> Column:
    h = F.xxhash64(F.lit(seed), F.col("car_id"), F.col("tick"), F.lit(field))
    return (F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))).cast("int")


def _uuid4(seed: int) -> Column:
    """A version-4 UUID (lower-case text) drawn from an md5 of seed, car and tick."""
    h = F.md5(F.concat_ws(":", F.lit(seed), F.col("car_id"), F.col("tick")))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-4"),
        F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


# Id spaces of generated fleets: 7-digit car ids and 9-digit driver ids.
CAR_IDS = (1_000_000, 9_000_000)
DRIVER_IDS = (100_000_000, 900_000_000)
# Multipliers coprime to the id-space sizes, so i -> low + (a*i + b) mod size
# is a bijection: every car and driver id is drawn at most once.
CAR_MULTIPLIER = 7_654_321
DRIVER_MULTIPLIER = 123_456_791


def generate_fleet(
    spark: SparkSession, n: int, seed: int, model_ids: list[int], color_ids: list[int]
) -> DataFrame:
    """``n`` cars with distinct car and driver ids and a model and color drawn
    uniformly from the given catalogue ids; rows depend only on the seed."""
    if not 0 < n <= CAR_IDS[1]:
        raise ValueError(f"a fleet holds between 1 and {CAR_IDS[1]} cars")
    if not model_ids or not color_ids:
        raise ValueError("catalogue ids are needed")

    def permuted(low: int, size: int, multiplier: int, salt: str) -> Column:
        offset = F.pmod(F.xxhash64(F.lit(seed), F.lit(salt)), F.lit(size))
        return F.lit(low) + F.pmod(F.col("id") * F.lit(multiplier) + offset, F.lit(size))

    def pick(ids: list[int], salt: str) -> Column:
        h = F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(salt)), F.lit(len(ids)))
        return F.element_at(F.array(*[F.lit(int(i)) for i in ids]), (h + 1).cast("int")).cast("long")

    return spark.range(n).select(
        permuted(*CAR_IDS, CAR_MULTIPLIER, "car").alias("car_id"),
        permuted(*DRIVER_IDS, DRIVER_MULTIPLIER, "driver").alias("driver_id"),
        pick(model_ids, "model").alias("model_id"),
        pick(color_ids, "color").alias("color_id"),
    )


def generate_readings(cars: DataFrame, start: datetime, ticks: int, seed: int) -> DataFrame:
    """One reading per car of ``cars`` (distinct non-null ``car_id``) and
    second ``0..ticks-1`` after ``start``. An empty fleet is an error."""
    if ticks < 1:
        raise ValueError("ticks must be positive")
    fleet = cars.select("car_id").where(F.col("car_id").isNotNull()).distinct()
    if fleet.isEmpty():
        raise ValueError("cannot generate readings for an empty fleet")
    start_us = int(start.astimezone(timezone.utc).timestamp()) * 1_000_000 + start.microsecond
    ticks_col = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ticks - 1).cast("long")))
    rows = fleet.select("car_id", ticks_col.alias("tick"))
    return rows.select(
        _uuid4(seed).alias("event_id"),
        F.timestamp_micros(F.lit(start_us) + F.col("tick") * 1_000_000).alias("event_time"),
        "car_id",
        _uniform(seed, "speed", *SPEED_RANGE).alias("speed"),
        _uniform(seed, "rpm", *RPM_RANGE).alias("rpm"),
        _uniform(seed, "gear", *GEAR_RANGE).alias("gear"),
    ).select(*READING_COLUMNS)


# Buckets of the fleet in the streaming producer: each tick is emitted as
# this many rows, one per bucket, and joined to the cars of its bucket.
STREAM_BUCKETS = 64


def reading_stream(
    spark: SparkSession,
    cars: DataFrame,
    start: datetime,
    seed: int,
    ticks_per_batch: int = 1,
    buckets: int = STREAM_BUCKETS,
) -> DataFrame:
    """Readings as an unbounded stream: one per car per tick, a tick being one
    second after ``start``, ``ticks_per_batch`` ticks per micro-batch.

    The ``rate-micro-batch`` source emits ``buckets`` rows per tick; each is
    equi-joined to the cars of its bucket (a hash of the car id), so every
    car gets exactly one reading per tick without a cross join, and the
    values equal those of :func:`generate_readings` for the same seed.
    """
    fleet = (
        cars.select("car_id")
        .where(F.col("car_id").isNotNull())
        .distinct()
        .withColumn("bucket", F.pmod(F.xxhash64("car_id"), F.lit(buckets)))
    )
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", ticks_per_batch * buckets)
        .load()
        .select(
            F.expr(f"value div {int(buckets)}").alias("tick"),
            F.pmod(F.col("value"), F.lit(buckets)).alias("bucket"),
        )
    )
    start_us = int(start.astimezone(timezone.utc).timestamp()) * 1_000_000 + start.microsecond
    return ticks.join(fleet, "bucket").select(
        _uuid4(seed).alias("event_id"),
        F.timestamp_micros(F.lit(start_us) + F.col("tick") * 1_000_000).alias("event_time"),
        "car_id",
        _uniform(seed, "speed", *SPEED_RANGE).alias("speed"),
        _uniform(seed, "rpm", *RPM_RANGE).alias("rpm"),
        _uniform(seed, "gear", *GEAR_RANGE).alias("gear"),
    )


def reading_messages(readings: DataFrame) -> DataFrame:
    """Readings as raw-topic messages, times with microseconds and offset."""
    return encode_messages(readings, "car_id", timestamp_format=PRODUCER_TIME_FORMAT)
