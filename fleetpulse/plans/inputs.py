"""Lazy access to the telemetry tables of one folder and their derived stages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.rules import expected_gear
from fleetpulse.model import DEFAULT_RULES, POSITION_COLUMNS, AlertRules
from fleetpulse.operators.detect import detect_alerts
from fleetpulse.operators.enrich import enrich, fleet_matches, of_registered_cars
from fleetpulse.sources.messages import valid_readings
from fleetpulse.sources.tables import read_table


@dataclass(frozen=True)
class TelemetryTables:
    """The four tables of a folder and the pipeline stages built on them."""

    spark: SparkSession
    folder: str

    def table(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.folder, name, list(columns) or None)

    def messages(self, *columns: str) -> DataFrame:
        """The raw topic."""
        return self.table("sensor_messages", *columns)

    def cars(self, snapshot: str = "cars") -> DataFrame:
        return self.table(snapshot, "car_id", "driver_id", "model_id", "color_id")

    def models(self) -> DataFrame:
        return self.table("car_models", "model_id", "car_brand", "car_model")

    def colors(self) -> DataFrame:
        return self.table("car_colors", "color_id", "color_name")

    def readings(self) -> DataFrame:
        """Valid readings with their broker position and time."""
        return valid_readings(self.messages("msg_value", *POSITION_COLUMNS))

    def judged_readings(self, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
        """Valid readings with the gear they should be in, before any lookup."""
        return self.readings().withColumn("expected_gear", expected_gear("speed", rules.kmh_per_gear))

    def of_registered_cars(self, per_car: DataFrame, *counts: str) -> DataFrame:
        """Measures per car over ``judged_readings`` as they are over ``enriched``."""
        matches = fleet_matches(self.cars(), self.models(), self.colors())
        return of_registered_cars(per_car, matches, counts)

    def enriched(self, rules: AlertRules = DEFAULT_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
        return enrich(
            self.readings(), self.cars(), self.models(), self.colors(), rules, keep=keep
        )

    def alerts(self, rules: AlertRules = DEFAULT_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
        return detect_alerts(self.enriched(rules, keep), rules)
