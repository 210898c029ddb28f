"""Load the named Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_series(spark: SparkSession, folder: str) -> DataFrame:
    """The area catalogue: one row per ``perimetre`` with its zone and reading step."""
    return read_table(spark, folder, "grid_series")
