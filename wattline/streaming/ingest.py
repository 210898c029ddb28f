"""Keep a state table, a document index and a quarantine current from the log stream.

Every micro-batch is decoded once and written to independent sinks with no
shared commit, so each write is idempotent on its own:

* quarantine: rejected messages of the batch replace the batch's own folder;
* state: the batch's latest row per key is merged with the stored rows of the
  days it touches (the greater ``(timestamp, partition, offset)`` wins), staged,
  and the touched day partitions are overwritten;
* index and day views: recomputed from the merged state of the touched days.

A retried or replayed batch therefore leaves every sink as it was, and an
older revision arriving late never replaces a newer one.  The state lives in
the table, not in the stream, so lateness is unlimited.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from wattline import session
from wattline.operators import changelog, encode, records
from wattline.schema import STATE_COLUMNS, STATE_SCHEMA
from wattline.sinks.retry import RetryPolicy

DAY = "day"
STATE_TABLE_SCHEMA = StructType(list(STATE_SCHEMA.fields) + [StructField(DAY, DateType(), True)])
QUARANTINE_DDL = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key STRING, value STRING, "
    "reason STRING, batch BIGINT"
)


@dataclass
class IngestTargets:
    """Where the ingest writes: state table, index, quarantine, day views and scratch space."""

    root: str
    views: dict[str, Callable[[DataFrame], DataFrame]] = field(default_factory=dict)

    @property
    def state(self) -> str:
        return os.path.join(self.root, "state")

    @property
    def index(self) -> str:
        return os.path.join(self.root, "index")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    @property
    def staging(self) -> str:
        return os.path.join(self.root, "staging")

    def view(self, name: str) -> str:
        return os.path.join(self.root, "views", name)


def ensure_state_table(spark: SparkSession, targets: IngestTargets) -> None:
    """Create the empty state table once, before the stream starts; an existing table is kept."""
    spark.createDataFrame([], STATE_TABLE_SCHEMA).write.mode("ignore").partitionBy(DAY).parquet(targets.state)


def read_state(spark: SparkSession, targets: IngestTargets) -> DataFrame:
    return spark.read.schema(STATE_TABLE_SCHEMA).parquet(targets.state)


def read_quarantine(spark: SparkSession, targets: IngestTargets) -> DataFrame:
    """Rejected messages, each once, however the batches that stored them were cut."""
    stored = spark.read.schema(QUARANTINE_DDL).parquet(targets.quarantine)
    return stored.dropDuplicates(["topic", "partition", "offset"])


def _overwrite_days(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path)


class IngestBatch:
    """The ``foreachBatch`` function of the ingest stream."""

    def __init__(self, spark: SparkSession, series: DataFrame, targets: IngestTargets, retry: RetryPolicy | None = None):
        self.spark = spark
        self.series = series
        self.targets = targets
        self.retry = retry or RetryPolicy()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        decoded = records.without_valid_text(records.decode_log(batch, self.series)).persist()
        try:
            self._quarantine(decoded, batch_id)
            staging = self._staging(batch_id)
            resumed = session.path_exists(self.spark, f"{staging}/_SUCCESS")
            merged = self._merge_state(decoded, batch_id, staging)
            self.retry.run("index", batch_id, lambda: self._index(merged))
            for name, fn in self.targets.views.items():
                write = lambda fn=fn, name=name: _overwrite_days(fn(merged.drop(DAY)), self.targets.view(name))
                self.retry.run(name, batch_id, write)
            if not resumed:
                session.remove_own(self.spark, staging)
        finally:
            decoded.unpersist()

    def _quarantine(self, decoded: DataFrame, batch_id: int) -> None:
        rows = records.quarantine_rows(decoded).withColumn("batch", F.lit(batch_id).cast("long"))
        self.retry.run(
            "quarantine",
            batch_id,
            lambda: rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(self.targets.quarantine),
        )

    def _staging(self, batch_id: int) -> str:
        """The batch's own folder; a replay is another query and so never finds an old one."""
        return batch_staging(self.spark, self.targets.staging, batch_id)

    def _merge_state(self, decoded: DataFrame, batch_id: int, staging: str) -> DataFrame:
        incoming = changelog.with_seq(records.decoded_messages(decoded))
        return merge_into_state(
            self.spark,
            self.targets.state,
            incoming,
            staging,
            write=lambda staged: self.retry.run("state", batch_id, lambda: _overwrite_days(staged, self.targets.state)),
        )

    def _index(self, merged: DataFrame) -> None:
        _overwrite_days(encode.index_documents(merged, keep=[DAY]), self.targets.index)


def batch_staging(spark: SparkSession, root: str, batch_id: int) -> str:
    """The staging folder of a micro-batch of the running query."""
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
    return os.path.join(root, f"{query}-{batch_id}")


def merge_into_state(
    spark: SparkSession,
    state_path: str,
    incoming: DataFrame,
    staging: str,
    write: Callable[[DataFrame], None] | None = None,
    schema: StructType = STATE_TABLE_SCHEMA,
) -> DataFrame:
    """Merge state-shaped rows into the day-partitioned state table at ``state_path``.

    One aggregation over the stored rows of the touched days and the latest
    incoming rows keeps the greatest sequence per key.  The result is staged
    first and then overwrites only the touched day partitions, so a retry
    converges on the same table and untouched days are never rewritten.

    A complete staged copy means that a former attempt of the same batch may
    have stopped while it replaced those days.  The copy is then written
    again as it is, since days missing from the table can't be merged.

    ``schema`` is that of the table, its ``day`` last; stored rows lack the
    columns that were added since, and hold null there.
    """
    columns = schema.names[:-1]
    write = write or (lambda df: _overwrite_days(df, state_path))
    if session.path_exists(spark, f"{staging}/_SUCCESS"):
        staged = spark.read.schema(schema).parquet(staging)
        write(staged)
        return staged
    touched = incoming.select(F.to_date("event_time").alias(DAY)).distinct()
    stored = spark.read.schema(schema).parquet(state_path).join(touched, DAY, "left_semi")
    latest = changelog.latest_rows(incoming, changelog.STATE_KEY, columns).withColumn(DAY, F.to_date("event_time"))
    # Ranges that begin with the day keep each task on few day folders, so a
    # day is written as few files however many areas it holds.  Equal keys
    # meet in one range, so stored rows are shuffled only once.
    keys = [DAY, *changelog.STATE_KEY]
    ranged = stored.select(*columns, DAY).unionByName(latest).repartitionByRange(*keys)
    changelog.latest_rows(ranged, keys, [*columns, DAY]).write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(schema).parquet(staging)
    write(staged)
    return staged


def start_ingest(
    stream: DataFrame,
    series: DataFrame,
    targets: IngestTargets,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    retry: RetryPolicy | None = None,
    sink: type[IngestBatch] = IngestBatch,
) -> StreamingQuery:
    """Start the ingest: the state table is created first, then every micro-batch fans out to the sinks."""
    spark = stream.sparkSession
    session.prepare(spark)
    ensure_state_table(spark, targets)
    writer = stream.writeStream.foreachBatch(sink(spark, series, targets, retry)).option(
        "checkpointLocation", checkpoint
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def state_view(spark: SparkSession, targets: IngestTargets) -> DataFrame:
    """The state table as state rows (without its partition column)."""
    return read_state(spark, targets).select(*STATE_COLUMNS)


def index_view(spark: SparkSession, targets: IngestTargets) -> DataFrame:
    return spark.read.parquet(targets.index).drop(DAY)
