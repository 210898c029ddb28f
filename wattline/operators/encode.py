"""Messages and index documents encoded from decoded rows or the state table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions import timeops
from wattline.operators.records import with_area
from wattline.schema import FIELD_NAMES, INDEX_NAME


def encode_messages(state: DataFrame) -> DataFrame:
    """Keyed JSON messages of state rows: key ``perimetre|date_heure``, the 37 fields, nulls kept."""
    value = F.to_json(F.struct(*FIELD_NAMES), {"ignoreNullFields": "false"})
    return state.select(
        "perimetre", "event_time", F.concat(F.col("perimetre"), F.lit("|"), F.col("date_heure")).alias("key"), value.alias("value")
    )


def document_id(perimetre: str = "perimetre", ts: str = "event_time"):
    return F.concat(F.col(perimetre), F.lit("|"), timeops.iso_utc(F.col(ts)))


def document_source():
    fields = [F.col("perimetre"), timeops.iso_utc(F.col("event_time")).alias("event_time")] + [F.col(n) for n in FIELD_NAMES]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def encode_documents(decoded: DataFrame) -> DataFrame:
    """One index document per decoded message, before deduplication; revisions share an id."""
    return decoded.select(
        "topic", "partition", "offset", F.lit(INDEX_NAME).alias("index"), document_id().alias("id"), document_source().alias("source")
    )


def index_documents(state: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One document per state row; its version is the winner's create time in microseconds."""
    return state.select(
        F.lit(INDEX_NAME).alias("index"),
        document_id().alias("id"),
        document_source().alias("source"),
        F.unix_micros("seq_ts").alias("version"),
        *(keep or []),
    )


def format_keys(state: DataFrame, series: DataFrame, with_offset: bool) -> DataFrame:
    """Each state row's instant as a local label, with or without the offset in force."""
    zoned = with_area(state.select("perimetre", "event_time"), series)
    fmt = timeops.offset_label if with_offset else timeops.local_label
    return zoned.select("perimetre", "event_time", fmt(F.col("event_time"), F.col("_zone")).alias("label"))
