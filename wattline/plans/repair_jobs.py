"""Jobs that publish what the state table lacks, or holds with other values, from the history export.

Each appends its messages to the log at ``target``, by default a new one in
the shared work folder, and returns what it found.  Messages published to that
log before count as ingested, so a repeated run publishes only what the
ingest rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline import session
from wattline.operators import changelog, export, records
from wattline.plans import common
from wattline.plans.export_jobs import BACKFILL_NOW
from wattline.plans.feed_jobs import TOPIC
from wattline.schema import LOG_SCHEMA_DDL
from wattline.sinks import message_log
from wattline.sources.message_log import LOG_COLUMNS
from wattline.sources.tables import read_table


def _accepted(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Valid messages of the folder's log and of the log at ``target``."""
    spark.createDataFrame([], LOG_SCHEMA_DDL).write.mode("ignore").parquet(target)
    log = read_table(spark, folder, "grid_log").select(*LOG_COLUMNS).unionByName(message_log.read_log(spark, target))
    return records.decoded_messages(records.decode_log(log, common.series(spark, folder)))


def _publish(spark: SparkSession, rows: DataFrame, target: str, name: str) -> DataFrame:
    """Store ``rows``, append those with a message to the log in ascending time, and return them all."""
    found = common.written(rows, name)
    messages = found.where("value IS NOT NULL").select("event_time", "key", "value")
    message_log.append_messages(spark, messages, target, TOPIC, order=["event_time", "key", "value"])
    return found.orderBy("event_time", "key")


def repair_missing_readings(spark: SparkSession, folder: str, now: str = BACKFILL_NOW, target: str | None = None) -> DataFrame:
    """Publish the settled history readings that never reached the state table, and only those.

    A reading whose messages were all rejected never reached it; one that is
    there with other values did.
    """
    session.prepare(spark)
    target = target or session.new_work_dir(spark, "repairs")
    messages = export.backfill_messages(read_table(spark, folder, "grid_export"), common.series(spark, folder), F.to_timestamp(F.lit(now)))
    stored = _accepted(spark, folder, target).select(*changelog.STATE_KEY).distinct()
    return _publish(spark, messages.join(stored, changelog.STATE_KEY, "left_anti"), target, "missing-readings")


def publish_settled_values(spark: SparkSession, folder: str, now: str = BACKFILL_NOW, target: str | None = None) -> DataFrame:
    """Publish consolidated and final values wherever the state table holds others or none; report lines that contradict each other."""
    session.prepare(spark)
    target = target or session.new_work_dir(spark, "settled")
    settled = export.settled_lines(read_table(spark, folder, "grid_export"), common.series(spark, folder), F.to_timestamp(F.lit(now)))
    state = changelog.latest_per_key(_accepted(spark, folder, target))
    return _publish(spark, export.settled_values(settled, state), target, "settled-values")
