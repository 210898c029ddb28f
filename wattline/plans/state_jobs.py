"""Jobs over the state table of a folder: encodings, labels, increments and the merge."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline import session
from wattline.functions import timeops
from wattline.operators import changelog, encode, records
from wattline.plans import common
from wattline.sinks import bulk_requests, document_index, state_buckets
from wattline.streaming import ingest

INCREMENT_CUTOFF = "2024-03-31T02:00:00Z"
MERGE_SPLIT = "2024-07-01T00:00:00Z"
BUCKET_SPLIT = "2024-12-01T00:00:00Z"


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each state row as a keyed JSON message."""
    return encode.encode_messages(common.state_rows(spark, folder))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded message as an index document."""
    return encode.encode_documents(common.decoded_messages(spark, folder))


def index_documents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge one document per area and instant into the index at ``target``; return the index.

    A stored document stays where its version is higher.  Without a ``target``
    the index is a new one in the shared work folder.
    """
    target = target or session.new_work_dir(spark, "index")
    documents = encode.index_documents(common.state_rows(spark, folder), keep=["event_time"])
    return document_index.merge_documents(spark, documents, target, f"{target}-staging/{uuid.uuid4().hex}")


def format_local_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each state row's instant as a local label without offset."""
    return encode.format_keys(common.state_rows(spark, folder), common.series(spark, folder), with_offset=False)


def format_offset_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each state row's instant as a local label with its UTC offset."""
    return encode.format_keys(common.state_rows(spark, folder), common.series(spark, folder), with_offset=True)


def filter_increment(spark: SparkSession, folder: str, cutoff: str = INCREMENT_CUTOFF) -> DataFrame:
    """Valid messages in the hour ending at ``cutoff``: open below, closed above."""
    times = records.event_times(common.decoded_log(spark, folder))
    c = F.to_timestamp(F.lit(cutoff))
    return times.where(timeops.in_hour_ending(F.col("event_time"), c)).select(
        "topic", "partition", "offset", "perimetre", "event_time"
    )


def upsert_state_table(spark: SparkSession, folder: str, split: str = MERGE_SPLIT) -> DataFrame:
    """Write the state before ``split``, merge every later message into that table and read it back."""
    # Both merges read their messages more than once, so these are decoded once and stored.
    decoded = common.written(common.decoded_messages(spark, folder), "decoded")
    before = F.col("timestamp") < F.to_timestamp(F.lit(split))
    root = session.new_work_dir(spark, "upsert")
    targets = ingest.IngestTargets(root)
    ingest.ensure_state_table(spark, targets)
    for name, part in (("earlier", decoded.where(before)), ("later", decoded.where(~before))):
        ingest.merge_into_state(spark, targets.state, changelog.with_seq(part), f"{targets.staging}/{name}")
    return ingest.state_view(spark, targets)


def bucketed_state_table(
    spark: SparkSession, folder: str, split: str = BUCKET_SPLIT, buckets: int = 16, target: str | None = None
) -> DataFrame:
    """Store the state before ``split`` in buckets by day and area, merge every later message, and report what that rewrote.

    Without a ``target`` the table is a new one in the shared work folder.
    """
    target = target or session.new_work_dir(spark, "buckets")
    # Both merges read the messages, so these are decoded once and stored.
    rows = common.written(changelog.with_seq(common.decoded_messages(spark, folder)), "decoded")
    before = F.col("seq_ts") < F.to_timestamp(F.lit(split))
    run = f"{target}-staging/{uuid.uuid4().hex}"
    state_buckets.merge_into_buckets(spark, rows.where(before), target, f"{run}/earlier", buckets)
    winners = state_buckets.merge_into_buckets(spark, rows.where(~before), target, f"{run}/later", buckets)
    return state_buckets.merge_report(state_buckets.read_buckets(spark, target), winners)


def bulk_index_requests(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the document index as bulk-request files to ``target``, by default a new folder; return what they hold."""
    target = target or session.new_work_dir(spark, "bulk-requests")
    # The longest document is looked for before any is written, so they are encoded once and stored.
    documents = common.written(encode.index_documents(common.state_rows(spark, folder)), "documents")
    bulk_requests.write_bulk_files(documents, target)
    return bulk_requests.read_bulk_files(spark, target)
