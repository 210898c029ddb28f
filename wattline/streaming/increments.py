"""The hourly increment as a stream over API responses, one publication per area and hour.

Responses arrive in fetch order.  Each micro-batch takes, per area and
settled hour not yet published, the first successful response to arrive
(ties: smaller request_id), publishes its records of that hour, and records
the hour as published.  Output and published hours are written per batch, and
a batch only skips hours published by earlier batches, so a retried batch
rewrites exactly its own output: no hour is lost or published twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline import session
from wattline.operators import responses

MESSAGES_DDL = "perimetre STRING, event_time TIMESTAMP, key STRING, value STRING, batch BIGINT"
HOURS_DDL = "perimetre STRING, window_end TIMESTAMP, batch BIGINT"


class IncrementBatch:
    def __init__(self, spark: SparkSession, series: DataFrame, root: str, since: Column, cutoff: Column):
        self.spark, self.series, self.root = spark, series, root
        self.since, self.cutoff = since, cutoff

    @property
    def messages(self) -> str:
        return os.path.join(self.root, "messages")

    @property
    def hours(self) -> str:
        return os.path.join(self.root, "published_hours")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        earlier = self.spark.read.schema(HOURS_DDL).parquet(self.hours).where(F.col("batch") < batch_id)
        fresh = batch.join(earlier.select("perimetre", "window_end"), ["perimetre", "window_end"], "left_anti")
        first = responses.pick_response(
            fresh.where(
                (F.col("window_end") > self.since)
                & (F.col("window_end") <= self.cutoff)
                & (F.col("window_end") == F.date_trunc("hour", F.col("window_end")))
            ),
            latest=False,
        ).persist()
        try:
            msgs = responses.increment_messages(
                first.withColumn("status", F.lit(200)).withColumn("fetched_at", F.lit(None).cast("timestamp")),
                self.series,
                self.since,
                self.cutoff,
            )
            _write_batch(msgs.withColumn("batch", F.lit(batch_id).cast("long")), self.messages)
            hours = first.select("perimetre", "window_end", F.lit(batch_id).cast("long").alias("batch"))
            _write_batch(hours, self.hours)
        finally:
            first.unpersist()


def _write_batch(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def run_increment_stream(
    spark: SparkSession, stream: DataFrame, series: DataFrame, root: str, checkpoint: str, since: Column, now: Column
) -> DataFrame:
    """Run the stream until the available responses are read; return every published message."""
    session.prepare(spark)
    sink = IncrementBatch(spark, series, root, since, responses.hour_floor_cutoff(now))
    spark.createDataFrame([], HOURS_DDL).write.mode("ignore").partitionBy("batch").parquet(sink.hours)
    spark.createDataFrame([], MESSAGES_DDL).write.mode("ignore").partitionBy("batch").parquet(sink.messages)
    q = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.schema(MESSAGES_DDL).parquet(sink.messages).drop("batch")
