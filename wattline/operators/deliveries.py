"""Producer delivery callbacks: outcome summaries and reconciliation with the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_report(deliveries: DataFrame) -> DataFrame:
    """Distinct outcomes per producer, topic and partition (deliveries) or error text (failures)."""
    distinct = deliveries.distinct()
    failed = F.col("error").isNotNull()
    return distinct.groupBy(
        "producer",
        "topic",
        F.when(~failed, F.col("partition")).alias("partition"),
        "error",
    ).agg(F.count(F.lit(1)).alias("outcomes"))


def delivery_reconciliation(deliveries: DataFrame, log: DataFrame) -> DataFrame:
    """Every reported delivery checked against the log as read back: found, and with the same key."""
    delivered = (
        deliveries.where(F.col("error").isNull())
        .groupBy("topic", "partition", "offset")
        .agg(F.min("key").alias("key"))
    )
    stored = log.select("topic", "partition", "offset", F.col("key").cast("string").alias("_log_key")).groupBy(
        "topic", "partition", "offset"
    ).agg(F.first("_log_key").alias("_log_key"), F.lit(True).alias("_found"))
    joined = delivered.join(stored, ["topic", "partition", "offset"], "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    return joined.select(
        "topic",
        "partition",
        "offset",
        "key",
        found.alias("found"),
        F.coalesce(found & (F.col("_log_key") == F.col("key")), F.lit(False)).alias("key_matches"),
    )
