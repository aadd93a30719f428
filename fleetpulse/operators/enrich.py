"""Dimension lookups: readings -> enriched readings, and the lookups that miss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.rules import expected_gear
from fleetpulse.model import DEFAULT_RULES, ENRICHED_COLUMNS, AlertRules
from fleetpulse.session import join_dimension


def fleet_dimension(cars: DataFrame, models: DataFrame, colors: DataFrame) -> DataFrame:
    """Cars joined to their model and color: one row per full catalogue match.

    Joining the dimensions with each other first means the large reading
    side is joined once instead of three times. Inner equi-joins associate, so
    the result equals the chained lookups: a null or unknown key drops the car,
    a repeated row repeats it.
    """
    return (
        cars.select("car_id", "driver_id", "model_id", "color_id")
        .join(models.select("model_id", "car_brand", "car_model"), "model_id")
        .join(colors.select("color_id", "color_name"), "color_id")
        .select(
            "car_id",
            "driver_id",
            F.col("car_brand").alias("brand_name"),
            F.col("car_model").alias("model_name"),
            "color_name",
        )
    )


def fleet_matches(cars: DataFrame, models: DataFrame, colors: DataFrame) -> DataFrame:
    """Per car id: its driver, how many enriched rows one reading of it becomes
    (``matches``), and how many of those are black, white or silver.

    Alert and stage counts can then be taken in one pass over the readings,
    weighting each reading by its matches instead of materialising the
    enriched rows.
    """
    from fleetpulse.functions.colors import SILVER_NAMES, normalize_color

    color = normalize_color("color_name")
    return fleet_dimension(cars, models, colors).groupBy("car_id").agg(
        F.max("driver_id").alias("driver_id"),  # the rows of a car are copies
        F.count(F.lit(1)).alias("matches"),
        F.count_if(color == "black").alias("black_matches"),
        F.count_if(color == "white").alias("white_matches"),
        F.count_if(color.isin(*SILVER_NAMES)).alias("silver_matches"),
    )


def enrich(
    readings: DataFrame,
    cars: DataFrame,
    models: DataFrame,
    colors: DataFrame,
    rules: AlertRules = DEFAULT_RULES,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Add driver, brand, model, color and expected gear to each reading.

    Each reading meets every cars row with its ``car_id`` and, through it,
    every catalogue row of its model and color; one row per full match.
    Names are kept as stored. ``keep`` carries extra reading columns (such
    as broker positions) through.

    The readings meet the joined dimensions once; see ``join_dimension``.
    """
    fleet = fleet_dimension(cars, models, colors)
    joined = join_dimension(readings, fleet, "car_id", "inner")
    return joined.select(
        *ENRICHED_COLUMNS[:-1],
        expected_gear("speed", rules.kmh_per_gear).alias("expected_gear"),
        *keep,
    )


def of_registered_cars(per_car: DataFrame, matches: DataFrame, counts: Sequence[str]) -> DataFrame:
    """Measures per car, taken over plain readings, as they would be over the enriched ones.

    Enrichment drops the readings of cars it cannot look up and repeats the others
    by the car's ``matches`` (see ``fleet_matches``). So readings can be aggregated before
    the join: with a fleet too large to broadcast, the join then gets a few rows of a busy car
    and not all its readings. ``counts`` names the columns that count readings. Adds ``driver_id``.
    """
    joined = join_dimension(per_car, matches.select("car_id", "driver_id", "matches"), "car_id")
    return joined.withColumns({name: F.col(name) * F.col("matches") for name in counts}).drop("matches")


def enrich_from_snapshots(
    readings: DataFrame,
    before: tuple[str, DataFrame],
    after: tuple[str, DataFrame],
    since: str,
    models: DataFrame,
    colors: DataFrame,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Like ``enrich``, with the fleet snapshot in force when a reading was taken.

    ``before`` and ``after`` are (name, cars); the second is in force from
    ``since`` on (ISO 8601 with zone). A reading without an event time counts by its broker
    time. Both snapshots make one dimension, so the readings are still joined once.
    """
    fleets = [fleet_dimension(cars, models, colors).withColumn("fleet_snapshot", F.lit(name)) for name, cars in (before, after)]
    taken = F.coalesce("event_time", "broker_time")
    in_force = F.when(taken < F.lit(since).cast("timestamp"), before[0]).otherwise(after[0])
    readings = readings.withColumn("fleet_snapshot", in_force)
    joined = join_dimension(readings, fleets[0].union(fleets[1]), ["car_id", "fleet_snapshot"])
    gear = expected_gear("speed", rules.kmh_per_gear).alias("expected_gear")
    return joined.select(*ENRICHED_COLUMNS[:-1], gear, "fleet_snapshot")


def join_misses(
    readings: DataFrame,
    cars: DataFrame,
    models: DataFrame,
    colors: DataFrame,
) -> DataFrame:
    """Readings that enrichment drops, with the first lookup that failed.

    For each car id the best stage any of its cars rows reaches is found on
    the dimension side (1 = known car, 2 = known model, 3 = known color);
    one left join of the readings then labels every miss.
    """
    model_ids = models.select("model_id").distinct().withColumn("model_ok", F.lit(True))
    color_ids = colors.select("color_id").distinct().withColumn("color_ok", F.lit(True))
    stage = (
        cars.select("car_id", "model_id", "color_id")
        .where(F.col("car_id").isNotNull())
        .join(model_ids, "model_id", "left")
        .join(color_ids, "color_id", "left")
        .select(
            "car_id",
            F.when(F.col("model_ok") & F.col("color_ok"), 3)
            .when(F.col("model_ok"), 2)
            .otherwise(1)
            .alias("stage"),
        )
        .groupBy("car_id")
        .agg(F.max("stage").alias("stage"))
    )
    labelled = join_dimension(readings, stage, "car_id", "left")
    reason = (
        F.when(F.col("stage").isNull(), F.lit("unknown_car"))
        .when(F.col("stage") == 1, F.lit("unknown_model"))
        .when(F.col("stage") == 2, F.lit("unknown_color"))
    )
    return (
        labelled.where(F.col("stage").isNull() | (F.col("stage") < 3))
        .withColumn("reason", reason)
    )
