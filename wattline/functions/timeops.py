"""Time labels, zones and settlement windows.

Labels come in two forms: a local wall time with its UTC offset
(``2024-03-31 03:00:00+02:00``, also with ``T``), which names one instant,
and a local wall time without offset (``2024-03-31T01:45:00``), which is read
in the area's zone.  All instants are UTC ``TimestampType`` values; the
session zone is UTC (see ``wattline.session.prepare``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.schema import DEFAULT_ZONE

OFFSET_LABEL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$"
LOCAL_LABEL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def zone_or_default(zone: Column) -> Column:
    """An area without a zone, or missing from the catalogue, reads as Europe/Paris."""
    return F.coalesce(zone, F.lit(DEFAULT_ZONE))


def has_offset(label: Column) -> Column:
    return F.coalesce(label.rlike(OFFSET_LABEL), F.lit(False))


def is_local_label(label: Column) -> Column:
    return F.coalesce(label.rlike(LOCAL_LABEL), F.lit(False))


def parse_offset_label(label: Column) -> Column:
    """The instant named by a label with offset, or null."""
    return F.when(
        has_offset(label),
        F.try_to_timestamp(F.regexp_replace(label, "T", " "), F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    )


def parse_wall_time(label: Column) -> Column:
    """A strictly valid ``YYYY-MM-DDTHH:MM:SS`` as a wall clock (UTC-session timestamp), or null."""
    return F.when(is_local_label(label), F.try_to_timestamp(label, F.lit("yyyy-MM-dd'T'HH:mm:ss")))


def wall_to_instant(wall: Column, zone: Column) -> Column:
    """The instant of a wall time in ``zone``; null for a wall time skipped by a clock change.

    A wall time that occurs twice reads as the earlier instant.
    """
    instant = F.to_utc_timestamp(wall, zone)
    return F.when(F.from_utc_timestamp(instant, zone) == wall, instant)


def parse_label(label: Column, zone: Column) -> Column:
    """Instant of either label form; ``zone`` is used only for labels without offset."""
    return F.coalesce(parse_offset_label(label), wall_to_instant(parse_wall_time(label), zone))


def local_wall_time(ts: Column, zone: Column) -> Column:
    """Wall-clock time of an instant in ``zone``, as TIMESTAMP_NTZ."""
    return F.from_utc_timestamp(ts, zone).cast("timestamp_ntz")


def offset_minutes(ts: Column, zone: Column) -> Column:
    """The zone's UTC offset in force at the instant, in minutes."""
    wall = F.from_utc_timestamp(ts, zone)
    return ((F.unix_micros(wall) - F.unix_micros(ts)) / F.lit(60_000_000)).cast("int")


def format_offset(minutes: Column) -> Column:
    """``+HH:MM`` / ``-HH:MM`` for an offset in minutes."""
    a = F.abs(minutes)
    return F.concat(
        F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad((a / 60).cast("int").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((a % 60).cast("string"), 2, "0"),
    )


def local_label(ts: Column, zone: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` wall time without offset (ambiguous in autumn)."""
    return F.date_format(F.from_utc_timestamp(ts, zone), "yyyy-MM-dd'T'HH:mm:ss")


def offset_label(ts: Column, zone: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS+HH:MM``: wall time and the offset in force, naming exactly ``ts``."""
    return F.concat(
        F.date_format(F.from_utc_timestamp(ts, zone), "yyyy-MM-dd HH:mm:ss"),
        format_offset(offset_minutes(ts, zone)),
    )


def iso_utc(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ`` in UTC."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def utc_day(ts: Column) -> Column:
    return F.to_date(ts)


def utc_month(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def settlement_cutoff(now: Column, zone: Column) -> Column:
    """End of the last settled hour at ``now``.

    The start of the local hour containing ``now`` in ``zone``, minus one hour
    of elapsed time.  Flooring in local time keeps zones with half-hour
    offsets on their own hour marks; subtracting on instants keeps clock
    changes from skipping or repeating an hour.
    """
    wall = F.from_utc_timestamp(now, zone)
    floored = F.date_trunc("hour", wall)
    shift = F.unix_micros(wall) - F.unix_micros(floored)
    return F.timestamp_micros(F.unix_micros(now) - shift) - F.expr("INTERVAL 1 HOUR")


def in_hour_ending(ts: Column, cutoff: Column, width: str = "1 hour") -> Column:
    """``cutoff - width < ts <= cutoff``: open below, closed above, in elapsed time."""
    return (ts > cutoff - F.expr(f"INTERVAL {width}")) & (ts <= cutoff)


def in_range(ts: Column, start: Column, end: Column) -> Column:
    """``start < ts <= end``: the bounds of a records-API call."""
    return (ts > start) & (ts <= end)
