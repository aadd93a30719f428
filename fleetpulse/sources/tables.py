"""Parquet tables: the dimension snapshots and the landed message topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("car_models", "car_colors", "cars", "sensor_messages")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_glob(folder: str, name: str) -> str:
    """A path that names exactly table ``name`` in ``folder``, whether it is
    stored as one Parquet file or as a directory of part files.

    A file stream source refuses a plain file path, but accepts a glob; the
    one-option brace group ``{name.parquet}`` matches only that name.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def read_table(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; ``columns`` prunes the scan."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_dimension(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a published dimension snapshot, whole or only some columns."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df
