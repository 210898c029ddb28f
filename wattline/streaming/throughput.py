"""How many messages a second the ingest takes, measured around each micro-batch, to size its trigger interval."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from wattline.streaming.ingest import IngestBatch, IngestTargets

TIMINGS_DDL = "messages BIGINT, seconds DOUBLE, batch BIGINT"


def _timings(targets: IngestTargets) -> str:
    return os.path.join(targets.root, "timings")


class TimedIngestBatch(IngestBatch):
    """The ingest's ``foreachBatch`` function, which also stores how long all sinks of a batch took.

    Messages are counted by the pass that decodes them.  A retried batch
    replaces its own timing.
    """

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        taken = Observation()
        started = time.monotonic()
        super().__call__(batch.observe(taken, F.count(F.lit(1)).alias("messages")), batch_id)
        row = (taken.get["messages"], time.monotonic() - started, batch_id)
        timing = self.spark.createDataFrame([row], TIMINGS_DDL).coalesce(1)
        timing.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(_timings(self.targets))


def read_throughput(spark: SparkSession, targets: IngestTargets) -> DataFrame:
    """One row per micro-batch that took messages, numbered from 0 in running order."""
    taken = spark.read.schema(TIMINGS_DDL).parquet(_timings(targets)).where("messages > 0")
    number = (F.row_number().over(Window.orderBy("batch")) - 1).cast("long")
    return taken.select(number.alias("batch"), "messages", "seconds", (F.col("messages") / F.col("seconds")).alias("messages_per_second"))
