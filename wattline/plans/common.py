"""Inputs shared by the jobs: the decoded log and the state table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline import session
from wattline.operators import changelog, records
from wattline.sources.tables import read_series, read_table


def decoded_log(spark: SparkSession, folder: str, area: str | None = None) -> DataFrame:
    """Every log row decoded and checked (see ``records.decode_log``); with ``area``, only that area's."""
    session.prepare(spark)
    log = read_table(spark, folder, "grid_log")
    if area is not None:
        log = log.where(F.col("key").cast("string").startswith(f"{area}|"))
    return records.decode_log(log, read_series(spark, folder))


def decoded_messages(spark: SparkSession, folder: str, area: str | None = None) -> DataFrame:
    return records.decoded_messages(decoded_log(spark, folder, area))


def state_rows(spark: SparkSession, folder: str, area: str | None = None) -> DataFrame:
    """Latest revision per (perimetre, event_time) over the whole log, or over one area's messages."""
    return changelog.latest_per_key(decoded_messages(spark, folder, area))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and return what it holds."""
    path = session.new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def series(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return read_series(spark, folder)
