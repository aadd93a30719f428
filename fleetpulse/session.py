"""Session-level helpers: shared work folders, stored tables and dimension joins."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at storage every executor can reach.
    Only a local session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetpulse-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/fleetpulse/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    For an aggregated table that several branches of a job consume: without
    it each branch may prune the table differently, and the scan, decoding
    and joins under it would run once per branch. The checkpoint is
    reliable storage, so a lost executor does not force a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it from there.

    Later steps then neither repeat the work nor lose it with an executor, and
    the planner sees the table's real size when it chooses between a broadcast
    and a shuffle.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_dimension(big: DataFrame, dim: DataFrame, key: str | list[str], how: str = "inner") -> DataFrame:
    """Join a data-sized table to a dimension on ``key``.

    The dimension is stored first. The planner so knows its bytes and
    broadcasts it below ``spark.sql.autoBroadcastJoinThreshold``; above, it
    shuffles both sides, and adaptive execution splits the partition of a busy key.
    """
    return big.join(stored(dim, "dimension"), key, how)
