"""Jobs that publish the backfill and the hourly readings to one topic and keep the state current from it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline import session
from wattline.operators import records
from wattline.plans import api_jobs, common
from wattline.schema import FIELD_NAMES
from wattline.sinks import message_log
from wattline.sources.message_log import read_message_stream
from wattline.streaming import ingest

TOPIC = "grid-mix"
RECEIPT_DDL = "feed STRING, delivered BIGINT, failed BIGINT, first_time TIMESTAMP, last_time TIMESTAMP, bytes BIGINT"


def publish_feeds(spark: SparkSession, folder: str, log: str, topic: str = TOPIC) -> DataFrame:
    """Append every message of the backfill, then every hourly one, to ``topic`` of the log; return a receipt.

    The receipt has one row per feed, counted while it was written.  A write
    that fails for good stops the job, so none of a receipt's messages failed.
    """
    session.prepare(spark)
    rows = []
    for feed, messages in api_jobs.message_feeds(spark, folder).items():
        wrote = message_log.append_messages(spark, messages, log, topic, order=["event_time", "key", "value"])
        rows.append((feed, wrote["delivered"], 0, wrote["first"], wrote["last"], wrote["bytes"]))
    return spark.createDataFrame(rows, RECEIPT_DDL)


def publish_receipt(spark: SparkSession, folder: str, log: str | None = None) -> DataFrame:
    """Publish both feeds to a log, by default a new one, and report what was delivered."""
    return publish_feeds(spark, folder, log or os.path.join(session.new_work_dir(spark, "feeds"), "log"))


def feeds_to_state(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish both feeds, ingest the topic from its start, and return the state with the feed each row came from.

    The log, the state table, the index and the quarantine lie below ``root``,
    an unused folder, by default one in the shared work folder.  What was published later wins, so an hourly
    message replaces a backfill message of its reading.
    """
    root = root or session.new_work_dir(spark, "feeds")
    log, targets = os.path.join(root, "log"), ingest.IngestTargets(os.path.join(root, "sinks"))
    receipt = publish_feeds(spark, folder, log)
    series = common.series(spark, folder)
    ingest.start_ingest(read_message_stream(spark, log), series, targets, os.path.join(root, "checkpoint")).awaitTermination()
    accepted = records.valid(records.decode_log(message_log.read_log(spark, log), series))
    counts = accepted.groupBy("perimetre", "event_time").agg(F.count(F.lit(1)).alias("messages"))
    # All messages of one append carry its time, so the backfill's is the log's first.
    first = message_log.read_log(spark, log).agg(F.min("timestamp").alias("first"))
    backfilled = not receipt.where("feed = 'backfill' AND delivered > 0").isEmpty()
    feed = F.when((F.col("seq_ts") == F.col("first")) & F.lit(backfilled), "backfill").otherwise("hourly")
    state = ingest.state_view(spark, targets).join(counts, ["perimetre", "event_time"]).crossJoin(F.broadcast(first))
    return state.select("perimetre", "event_time", feed.alias("feed"), "messages", *FIELD_NAMES)
