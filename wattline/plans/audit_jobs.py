"""Audits of the message log of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline import session
from wattline.functions import ordered
from wattline.operators import audits
from wattline.plans import common
from wattline.sources.tables import read_table


def _log(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, folder, "grid_log")


def key_collision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Instants stored under more than one label text."""
    return audits.key_collision_audit(common.decoded_messages(spark, folder))


def ambiguous_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Offset-less labels in the repeated autumn hour of their area's zone."""
    return audits.ambiguous_label_audit(common.decoded_messages(spark, folder), common.series(spark, folder))


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """How often and over what period each reading was published or revised."""
    return audits.revision_history(common.decoded_log(spark, folder))


def revision_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Each change of demand between consecutive revisions of a reading."""
    # Ordering reads its rows twice, so they are decoded once and stored.
    demand = common.decoded_messages(spark, folder).select(
        "perimetre", "event_time", "timestamp", "partition", "offset", "consommation"
    )
    return audits.revision_deltas(common.written(demand, "demand"))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Publication delay per area in fixed buckets."""
    return audits.late_arrival_profile(common.decoded_messages(spark, folder))


def lateness_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate publication-delay percentiles per area."""
    return audits.lateness_quantiles_approx(common.decoded_messages(spark, folder))


def distinct_instants_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct instants per area."""
    return audits.distinct_instants_approx(common.decoded_messages(spark, folder))


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages sent more than once with identical key and value."""
    return audits.duplicate_message_report(_log(spark, folder))


def out_of_order_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows created before a row at a smaller offset of the same partition."""
    return audits.out_of_order_timestamps(_log(spark, folder))


def order_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """A dense 1-based position for every valid message in time order."""
    decoded = common.decoded_messages(spark, folder).select(
        "topic", "partition", "offset", "perimetre", "event_time", "timestamp"
    )
    order = ["event_time", "perimetre", "timestamp", "partition", "offset", "topic"]
    numbered = ordered.global_position(common.written(decoded, "positions"), order)
    return numbered.select("topic", "partition", "offset", "perimetre", "event_time", "position")


def live_data_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How far first published values were from the latest ones, per area and measure."""
    return audits.live_accuracy(common.decoded_messages(spark, folder))
