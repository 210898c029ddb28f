"""Jobs that decode, check and deduplicate the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions import timeops
from wattline.operators import changelog, records
from wattline.plans import common


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every log message checked: valid or rejected, with the first failing check."""
    return records.validation_outcomes(common.decoded_log(spark, folder))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected messages with raw key and value text and their reason; return the table."""
    return common.written(records.quarantine_rows(common.decoded_log(spark, folder)), "quarantine")


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Area, label as written and UTC instant of each valid message."""
    return records.event_times(common.decoded_log(spark, folder))


def coerce_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The 36 measures of each valid message in their declared types."""
    return records.coerced_measures(common.decoded_log(spark, folder))


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid message as a typed record with area, instant and log position."""
    return common.decoded_messages(spark, folder)


def conform_record(spark: SparkSession, folder: str) -> DataFrame:
    """The 37 record columns of each valid message, in declared order."""
    return records.conform(common.decoded_log(spark, folder))


def text_measure_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric views of the six text measures of each valid message."""
    return records.text_measure_numbers(records.coerced_measures(common.decoded_log(spark, folder)))


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """One row per area and instant: the last-arrived valid message."""
    return common.state_rows(spark, folder)


def reference_key_state(spark: SparkSession, folder: str) -> DataFrame:
    """One row per area and label text, as a table keyed by the label string would hold."""
    return changelog.latest_per_key(common.decoded_messages(spark, folder), changelog.LABEL_KEY)


def to_local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Wall-clock time of each valid message's instant in its area's zone."""
    times = records.event_times(common.decoded_log(spark, folder))
    zoned = records.with_area(times, common.series(spark, folder))
    return zoned.select(
        "topic",
        "partition",
        "offset",
        "perimetre",
        "event_time",
        timeops.local_wall_time(F.col("event_time"), F.col("_zone")).alias("local_time"),
    )


def reading_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each reading with the period in which it was current."""
    # Ordering reads its rows twice, so they are decoded once and stored.
    return changelog.reading_versions(common.written(common.decoded_messages(spark, folder), "decoded"))
