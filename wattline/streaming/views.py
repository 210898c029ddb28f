"""Streaming views: latest-per-key as a stateful aggregation, quarantine counts, copies and sink counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline import session
from wattline.operators import changelog, records
from wattline.schema import STATE_COLUMNS
from wattline.sources.message_log import read_message_stream
from wattline.streaming import ingest


def read_view(spark: SparkSession, targets: ingest.IngestTargets, name: str) -> DataFrame:
    """A day view as written: ``perimetre``, ``day`` (its partition column), then the other columns."""
    df = spark.read.parquet(targets.view(name))
    rest = [c for c in df.columns if c not in ("perimetre", ingest.DAY)]
    return df.select("perimetre", ingest.DAY, *rest)


def sink_counts(spark: SparkSession, targets: ingest.IngestTargets) -> DataFrame:
    """Rows held by each sink: state, index and quarantine."""
    state = ingest.read_state(spark, targets).select(F.lit("state").alias("sink"))
    index = ingest.index_view(spark, targets).select(F.lit("index").alias("sink"))
    quarantine = ingest.read_quarantine(spark, targets).select(F.lit("quarantine").alias("sink"))
    return state.unionByName(index).unionByName(quarantine).groupBy("sink").agg(F.count(F.lit(1)).alias("rows"))


def copy_stream(spark: SparkSession, source: str, target: str, checkpoint: str, **options) -> DataFrame:
    """Read the log stream from the earliest offset into a Parquet copy; returns the copy."""
    stream = read_message_stream(spark, source, **options)
    q = (
        stream.select("topic", "partition", "offset", "timestamp", "key", "value")
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(target)


def stream_latest(
    spark: SparkSession, source: str, series: DataFrame, table: str, checkpoint: str, **options
) -> DataFrame:
    """Latest row per (perimetre, event_time) as a streaming aggregation with no watermark.

    No record is ever too late: the aggregation keeps one row per key in its
    state store and emits updated keys each micro-batch, which are merged
    into the day-partitioned ``table`` by sequence, rewriting only the days
    a batch touches.  The aggregation's state grows with the number of keys.
    """
    session.prepare(spark)
    decoded = records.decoded_messages(records.decode_log(read_message_stream(spark, source, **options), series))
    latest = changelog.latest_per_key(decoded)
    spark.createDataFrame([], ingest.STATE_TABLE_SCHEMA).write.mode("ignore").partitionBy(ingest.DAY).parquet(table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        staging = ingest.batch_staging(spark, f"{table}-staging", batch_id)
        resumed = session.path_exists(spark, f"{staging}/_SUCCESS")
        # The merge reads its rows more than once; each time, the messages would be decoded and aggregated again.
        batch.persist()
        try:
            if resumed:
                # The staged copy stands for the batch, yet its input must be read, or the aggregation has no state to commit.
                batch.write.format("noop").mode("overwrite").save()
            ingest.merge_into_state(spark, table, batch, staging)
        finally:
            batch.unpersist()
        if not resumed:
            session.remove_own(spark, staging)

    q = (
        latest.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(ingest.STATE_TABLE_SCHEMA).parquet(table).select(*STATE_COLUMNS)


def quarantine_counts(
    spark: SparkSession, source: str, series: DataFrame, table: str, checkpoint: str, **options
) -> DataFrame:
    """Rejected messages per day of arrival and reason, counted exactly once by a checkpointed aggregation."""
    session.prepare(spark)
    decoded = records.decode_log(read_message_stream(spark, source, **options), series)
    counts = (
        records.rejected(decoded)
        .groupBy(F.to_date("timestamp").alias("day"), "reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    q = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(table)
