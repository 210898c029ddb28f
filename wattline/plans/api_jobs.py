"""Jobs over the saved records-API responses of a folder.

Time parameters are keyword arguments; the defaults are the as-of instants
these jobs are documented with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline import session
from wattline.operators import changelog, export, responses
from wattline.plans import common
from wattline.schema import RECORD_FIELDS
from wattline.sources.tables import read_table

RANGE_START = "2024-03-30T00:00:00Z"
RANGE_END = "2024-04-02T00:00:00Z"
HOURLY_NOW = "2024-06-15T12:59:00Z"
CATCH_UP_SINCE = "2024-01-01T00:00:00Z"
CATCH_UP_NOW = "2025-01-01T00:59:00Z"
BACKFILL_NOW = "2024-09-15T10:59:00Z"


def _t(text: str):
    return F.to_timestamp(F.lit(text))


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, folder, "grid_responses")


def unnest_results(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per record of every successful response."""
    return responses.unnest_results(_responses(spark, folder))


def scan_records(spark: SparkSession, folder: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """All records of a time range for every area, from the latest fetch of each window."""
    return responses.scan_records(_responses(spark, folder), _t(start), _t(end))


def response_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Calls that returned an error, a malformed, empty or short page, or records outside the window."""
    return responses.status_report(_responses(spark, folder))


def settlement_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """For each call, the end of the last settled hour at its fetch time."""
    return responses.with_cutoffs(_responses(spark, folder), common.series(spark, folder))


def hourly_increment(spark: SparkSession, folder: str, now: str = HOURLY_NOW) -> DataFrame:
    """Messages of the last settled hour at ``now``, for every area."""
    cutoff = responses.hour_floor_cutoff(_t(now))
    return responses.increment_messages(
        _responses(spark, folder), common.series(spark, folder), cutoff - F.expr("INTERVAL 1 HOUR"), cutoff
    )


def _settled_hours(spark: SparkSession, folder: str, since: str, now: str) -> DataFrame:
    """Messages of every settled hour after ``since`` up to the last settled hour at ``now``."""
    cutoff = responses.hour_floor_cutoff(_t(now))
    return responses.increment_messages(_responses(spark, folder), common.series(spark, folder), _t(since), cutoff)


def hourly_catch_up(
    spark: SparkSession, folder: str, since: str = CATCH_UP_SINCE, now: str = CATCH_UP_NOW, target: str | None = None
) -> DataFrame:
    """Publish every settled hour after ``since`` that ``target`` lacks; return what it holds.

    Without a ``target`` the messages go to a new one in the shared work folder.
    """
    target = target or session.new_work_dir(spark, "hourly")
    return publish_hourly(spark, folder, target, now, first_since=since)


def increment_window_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Hours no successful call covered between two covered windows of an area."""
    return responses.window_gaps(_responses(spark, folder))


def message_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The messages of each feed, in the order in which the feeds are published."""
    backfill = export.backfill_messages(
        read_table(spark, folder, "grid_export"), common.series(spark, folder), _t(BACKFILL_NOW)
    )
    hourly = _settled_hours(spark, folder, CATCH_UP_SINCE, CATCH_UP_NOW)
    return {"backfill": backfill, "hourly": hourly}


def combine_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The backfill of the export and the hourly catch-up as one feed, duplicates kept."""
    return changelog.combine_feeds(*message_feeds(spark, folder).items())


HOURS_DDL = "perimetre STRING, event_time TIMESTAMP, key STRING, value STRING, hour TIMESTAMP, run STRING"


def _published(spark: SparkSession, target: str) -> DataFrame:
    """The messages of every run that ended."""
    ended = spark.read.schema("run STRING").parquet(f"{target}/runs")
    return spark.read.schema(HOURS_DDL).parquet(f"{target}/messages").join(F.broadcast(ended), "run", "left_semi")


def publish_hourly(spark: SparkSession, folder: str, target: str, now: str, first_since: str = CATCH_UP_SINCE) -> DataFrame:
    """Publish every settled hour of each area that ``target`` lacks; return what is stored.

    The published hours are remembered for each area, so an hour whose
    response arrives late is published by the next run, whatever hours this or
    other areas have published since.  A run's messages count once its name is
    in ``runs``, the last thing it writes: what a stopped run left is ignored,
    and the next run publishes those hours.
    """
    session.prepare(spark)
    spark.createDataFrame([], HOURS_DDL).write.mode("ignore").partitionBy("run").parquet(f"{target}/messages")
    spark.createDataFrame([], "run STRING").write.mode("ignore").parquet(f"{target}/runs")
    done = _published(spark, target).select(F.col("perimetre").alias("_area"), F.col("hour").alias("_hour")).distinct()
    new = _responses(spark, folder).join(
        done, F.col("perimetre").eqNullSafe(F.col("_area")) & (F.col("window_end") == F.col("_hour")), "left_anti"
    )
    cutoff = responses.hour_floor_cutoff(_t(now))
    fresh = responses.increment_messages(new, common.series(spark, folder), _t(first_since), cutoff)
    hour = F.timestamp_seconds(F.ceil(F.unix_seconds("event_time") / F.lit(3600)) * 3600)
    run = uuid.uuid4().hex
    fresh.withColumns({"hour": hour, "run": F.lit(run)}).write.mode("append").partitionBy("run").parquet(f"{target}/messages")
    spark.range(1).select(F.lit(run).alias("run")).coalesce(1).write.mode("append").parquet(f"{target}/runs")
    return _published(spark, target).drop("hour", "run")


REVISIONS_DDL = (
    "request_id BIGINT, perimetre STRING, event_time TIMESTAMP, revision INT, key STRING, value STRING, "
    f"measures STRUCT<{', '.join(n + (': INT' if kind == 'int' else ': STRING') for n, kind in RECORD_FIELDS[1:])}>, run STRING"
)
HANDLED_DDL = "request_id BIGINT, run STRING"
PROBLEMS_DDL = "request_id BIGINT, perimetre STRING, window_end TIMESTAMP, status INT, problem STRING, run STRING"


def publish_revisions(spark: SparkSession, responses_table: DataFrame, series: DataFrame, target: str) -> DataFrame:
    """Publish every record of the responses that ``target`` has not handled yet, and again where one was corrected.

    The messages, the responses handled and those with an error, an empty or a
    short page are appended below ``target``.  As with the hourly publisher, a
    run counts once its name is in ``runs``, so a stopped run is repeated
    whole.  Returns all published messages.
    """
    session.prepare(spark)
    tables = {"messages": REVISIONS_DDL, "handled": HANDLED_DDL, "problems": PROBLEMS_DDL}
    for name, ddl in tables.items():
        spark.createDataFrame([], ddl).write.mode("ignore").partitionBy("run").parquet(f"{target}/{name}")
    spark.createDataFrame([], "run STRING").write.mode("ignore").parquet(f"{target}/runs")

    def stored(name: str) -> DataFrame:
        ended = spark.read.schema("run STRING").parquet(f"{target}/runs")
        return spark.read.schema(tables[name]).parquet(f"{target}/{name}").join(F.broadcast(ended), "run", "left_semi")

    new = responses_table.join(stored("handled").select("request_id"), "request_id", "left_anti")
    latest = F.max(F.struct("revision", "measures"))
    last = stored("messages").groupBy("perimetre", "event_time").agg(latest.alias("_l")).select("perimetre", "event_time", "_l.*")
    run = uuid.uuid4().hex
    fresh = {
        "messages": responses.record_revisions(new, series, last),
        "problems": responses.status_report(new).where("problem IN ('error', 'malformed', 'empty', 'short')"),
        "handled": new.select("request_id"),
    }
    for name, rows in fresh.items():
        rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{target}/{name}")
    spark.range(1).select(F.lit(run).alias("run")).coalesce(1).write.mode("append").parquet(f"{target}/runs")
    return stored("messages").drop("run", "measures")


def hourly_publisher(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish each area's readings from all responses, late and corrected ones included.

    Without a ``target`` the messages go to a new one in the shared work folder.
    """
    target = target or session.new_work_dir(spark, "revisions")
    return publish_revisions(spark, _responses(spark, folder), common.series(spark, folder), target)
