"""Dimension snapshots: publishing, previews and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.colors import color_family as color_family_of
from fleetpulse.functions.colors import is_silver, normalize_color, normalize_name
from fleetpulse.plans.inputs import TelemetryTables
from fleetpulse.session import checkpoint_root
from fleetpulse.sources import synthetic
from fleetpulse.streaming.refresh import has_versions, publish_snapshot

PREVIEW_ROWS = 20
# Size and seed of the fleet made when no other is asked for.
GENERATED_CARS = 20
FLEET_SEED = 1


def preview(df: DataFrame, key: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows by ascending ``key`` (a top-k, not a full sort)."""
    return df.orderBy(F.col(key).asc()).limit(n)


def dimension_root(spark: SparkSession) -> str:
    """Where dimensions are published if no path is given: one folder beside the sessions' checkpoint folders."""
    return f"{checkpoint_root(spark).rpartition('/')[0]}/fleetpulse-dimensions"


def publish(df: DataFrame, path: str, key: str) -> DataFrame:
    """Replace the snapshot at ``path`` by ``df`` and return it as readers will see it.

    The rows are first written as a new version beside ``path``, in ``<path>-versions``.
    Queries that are running read a version, which stays; anyone who
    starts later finds only the new rows at ``path``. A folder that holds
    anything but an earlier snapshot is left alone, with an error. Prints the rows written and the
    first of them.
    """
    spark, versions = df.sparkSession, f"{path.rstrip('/')}-versions"
    if not has_versions(spark, versions):  # nothing published can be at ``path`` yet
        df.limit(0).write.mode("errorifexists").parquet(path)
    snapshot = spark.read.schema(df.schema).parquet(publish_snapshot(df, versions))
    snapshot.write.mode("overwrite").parquet(path)
    print(f"published {snapshot.count()} rows to {path}")
    for row in preview(snapshot, key).collect():
        print(row.asDict())
    return snapshot


def publish_model_catalogue(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Publish the model catalogue as stored (nothing trimmed or filtered)."""
    models = TelemetryTables(spark, folder).models()
    return publish(models, path or f"{dimension_root(spark)}/car_models", "model_id")


def publish_color_catalogue(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Publish the color catalogue as stored (nothing trimmed or filtered)."""
    colors = TelemetryTables(spark, folder).colors()
    return publish(colors, path or f"{dimension_root(spark)}/car_colors", "color_id")


def publish_fleet_snapshot(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Publish the cars table as stored: repeats, nulls and unknown ids stay."""
    cars = TelemetryTables(spark, folder).cars()
    return publish(cars, path or f"{dimension_root(spark)}/cars", "car_id")


def generate_fleet(
    spark: SparkSession, folder: str, path: str | None = None, cars: int = GENERATED_CARS, seed: int = FLEET_SEED
) -> DataFrame:
    """Publish a synthetic fleet whose models and colors the catalogues in ``folder`` hold."""
    t = TelemetryTables(spark, folder)
    # The catalogues are small by nature: what a maker sells, not what is on the road.
    models = sorted(row[0] for row in t.models().select("model_id").distinct().collect())
    colors = sorted(row[0] for row in t.colors().select("color_id").distinct().collect())
    fleet = synthetic.generate_fleet(spark, cars, seed, models, colors)
    return publish(fleet, path or f"{dimension_root(spark)}/cars", "car_id")


def fleet_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Cars that the refreshed fleet snapshot adds, removes or changes."""
    t = TelemetryTables(spark, folder)
    values = ("driver_id", "model_id", "color_id")

    def side(snapshot: str, prefix: str) -> DataFrame:
        cars = distinct_cars(t.cars(snapshot))
        return cars.select("car_id", F.struct(*[F.col(c).alias(prefix + c) for c in values]).alias(prefix))

    both = side("cars", "old_").join(side("cars_refreshed", "new_"), "car_id", "full")
    same = F.lit(True)
    for c in values:
        same &= F.col(f"old_.old_{c}").eqNullSafe(F.col(f"new_.new_{c}"))
    change = F.when(F.col("old_").isNull(), "added").when(F.col("new_").isNull(), "removed").when(~same, "changed")
    pairs = [f"{p}.{p}{c}" for c in values for p in ("old_", "new_")]
    return both.select("car_id", change.alias("change"), *pairs).where("change is not null")


def fleet_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 fleet rows by ascending car id."""
    return preview(TelemetryTables(spark, folder).cars(), "car_id")


def dimension_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct non-null keys of each dimension table."""
    t = TelemetryTables(spark, folder)

    def counts(name: str, key: str) -> DataFrame:
        return t.table(name, key).select(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
        )

    return (
        counts("car_models", "model_id")
        .unionByName(counts("car_colors", "color_id"))
        .unionByName(counts("cars", "car_id"))
    )


def color_family(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalogue color with its normalised name and alert color family."""
    colors = TelemetryTables(spark, folder).colors()
    return colors.select(
        "color_id",
        "color_name",
        normalize_color("color_name").alias("normalized_color"),
        is_silver("color_name").alias("is_silver"),
        color_family_of("color_name").alias("color_family"),
    )


def distinct_cars(cars: DataFrame) -> DataFrame:
    """One row per car id (rows sharing a car id are copies)."""
    return cars.dropDuplicates(["car_id"])


def fleet_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Registered cars per catalogue model and color."""
    t = TelemetryTables(spark, folder)
    return (
        distinct_cars(t.cars())
        .groupBy("model_id", "color_id")
        .agg(F.count(F.lit(1)).alias("cars"))
        .join(t.models(), "model_id")
        .join(t.colors(), "color_id")
        .select("model_id", "color_id", "car_brand", "car_model", "color_name", "cars")
    )


def multi_car_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers registered to two or more cars, with the cars' ids."""
    cars = TelemetryTables(spark, folder).cars().where(F.col("driver_id").isNotNull())
    return (
        cars.select("driver_id", "car_id")
        .distinct()
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("cars"),
            F.array_sort(F.collect_list("car_id")).alias("car_ids"),
        )
        .where(F.col("cars") >= 2)
    )


def brand_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Brands written several ways in the model catalogue."""
    models = TelemetryTables(spark, folder).models().where(F.col("car_brand").isNotNull())
    return (
        models.groupBy(normalize_name("car_brand").alias("normalized_brand"))
        .agg(
            F.array_sort(F.collect_set("car_brand")).alias("spellings"),
            F.count(F.lit(1)).alias("models"),
        )
        .where(F.size("spellings") >= 2)
    )


def duplicate_car_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Car ids on several fleet rows and how many readings they multiply."""
    t = TelemetryTables(spark, folder)
    cars = t.cars()
    row = F.struct(*[F.col(c) for c in cars.columns])
    dup = (
        cars.groupBy("car_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            # Rows are equal (null equal to null) when the least and the
            # greatest row coincide.
            F.min(row).eqNullSafe(F.max(row)).alias("identical"),
        )
        .where(F.col("copies") >= 2)
    )
    hot = dup.select("car_id")
    readings = (
        t.readings()
        .select("car_id")
        .join(hot, "car_id", "left_semi")
        .groupBy("car_id")
        .agg(F.count(F.lit(1)).alias("multiplied_readings"))
    )
    return (
        dup.join(readings, "car_id", "left")
        .select(
            "car_id",
            "copies",
            "identical",
            F.coalesce("multiplied_readings", F.lit(0)).alias("multiplied_readings"),
        )
    )


def silent_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Registered cars without a single valid reading."""
    t = TelemetryTables(spark, folder)
    reporting = t.readings().select("car_id").where(F.col("car_id").isNotNull()).distinct()
    return distinct_cars(t.cars()).join(reporting, "car_id", "left_anti")


# Jobs of this module, each (spark, folder) -> DataFrame.
JOBS = (
    "publish_model_catalogue",
    "publish_color_catalogue",
    "publish_fleet_snapshot",
    "generate_fleet",
    "fleet_snapshot_diff",
    "fleet_preview",
    "dimension_row_counts",
    "color_family",
    "fleet_mix",
    "multi_car_drivers",
    "brand_spelling_variants",
    "duplicate_car_keys",
    "silent_cars",
)
