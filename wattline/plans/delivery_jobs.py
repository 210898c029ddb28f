"""Jobs over the producer delivery callbacks of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline import session
from wattline.operators import deliveries
from wattline.sources.tables import read_table


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery outcomes per topic and partition, and failures per error."""
    session.prepare(spark)
    return deliveries.delivery_report(read_table(spark, folder, "grid_deliveries"))


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each reported delivery checked against the log."""
    session.prepare(spark)
    return deliveries.delivery_reconciliation(
        read_table(spark, folder, "grid_deliveries"), read_table(spark, folder, "grid_log")
    )
