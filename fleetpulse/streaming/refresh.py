"""Replacing the fleet snapshot under a running enrichment stream.

A streaming query fixes the file list of its static sides when it starts,
and overwriting those files in place makes running tasks fail. A refresh
therefore writes the new snapshot to a new versioned path, stops the query,
and restarts it on the same checkpoint with the new snapshot: offsets resume,
and the readings that are left are enriched with the new fleet.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.model import DEFAULT_RULES, AlertRules
from fleetpulse.streaming.jobs import Dimensions, enrich_job
from fleetpulse.streaming.topics import Topic, run_to_end


def has_versions(spark: SparkSession, root: str) -> bool:
    """Whether a snapshot was ever published under ``root``."""
    try:
        return bool(spark.read.parquet(root).columns)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def publish_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version under ``root``; return its path.

    Versions are named for the time, so those of an earlier process stay.
    """
    path = f"{root.rstrip('/')}/version={time.time_ns()}"
    df.write.parquet(path)
    return path


@dataclass
class EnrichmentStream:
    """An enrichment query that can be stopped and restarted with new dimensions."""

    spark: SparkSession
    raw: Topic
    out: Topic
    checkpoint: str
    dims: Dimensions
    rules: AlertRules = DEFAULT_RULES
    cars_root: str | None = None
    query: StreamingQuery | None = field(default=None, repr=False)

    def start(self, available_now: bool = True) -> StreamingQuery:
        self.query = enrich_job(
            self.spark, self.raw, self.out, self.dims, self.checkpoint, self.rules, available_now
        )
        return self.query

    def run_available(self) -> None:
        """Process everything that has landed, then stop."""
        run_to_end(self.start(available_now=True))

    def stop(self) -> None:
        if self.query is not None and self.query.isActive:
            self.query.stop()

    def refresh_cars(self, cars: DataFrame) -> str:
        """Publish ``cars`` to a new path and use it from the next start on."""
        if self.cars_root is None:
            raise ValueError("cars_root is needed to publish new snapshots")
        self.stop()
        path = publish_snapshot(cars, self.cars_root)
        self.dims = replace(self.dims, cars=self.spark.read.parquet(path))
        return path
