"""Saved records-API responses: unnesting, status checks and the hourly increments.

A response row is one call for one area and one hour:
``(request_id, perimetre, window_start, window_end, fetched_at, status, body)``
where a 200 body is ``{"total_count": n, "results": [...]}`` with records in
ascending time, labelled in UTC with an offset.  A call asks for readings with
``window_start < t <= window_end``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from wattline.functions import numbers, ordered, timeops
from wattline.operators.export import record_json
from wattline.operators.records import with_area
from wattline.schema import FIELD_NAMES, RECORD_FIELDS

RECORD_TEXT = StructType([StructField(n, StringType(), True) for n in FIELD_NAMES])
ENVELOPE = StructType(
    [StructField("total_count", LongType(), True), StructField("results", ArrayType(RECORD_TEXT), True)]
)


def _typed_record(prefix: str) -> list[Column]:
    out = []
    for name, kind in RECORD_FIELDS:
        c = F.col(f"{prefix}.{name}")
        out.append((numbers.int_from_text(c) if kind == "int" else c).alias(name))
    return out


def parsed(responses: DataFrame) -> DataFrame:
    """Responses with the body parsed into ``_env`` (null when not an object with a results array)."""
    return responses.withColumn("_env", F.from_json("body", ENVELOPE))


def unnest_results(responses: DataFrame) -> DataFrame:
    """One typed row per record of every status-200 response, with its 1-based position."""
    ok = parsed(responses).where(F.col("status") == 200)
    rows = ok.select("request_id", "perimetre", F.posexplode("_env.results").alias("_pos", "_r"))
    return rows.select("request_id", "perimetre", (F.col("_pos") + 1).cast("int").alias("position"), *_typed_record("_r"))


def status_report(responses: DataFrame) -> DataFrame:
    """Calls that did not return a complete, usable page, with the first problem found."""
    env = parsed(responses)
    results = F.col("_env.results")
    times = F.transform(results, lambda r: timeops.parse_offset_label(r["date_heure"]))
    outside = F.exists(
        times,
        lambda t: t.isNull() | (t <= F.col("window_start")) | (t > F.col("window_end")),
    )
    problem = (
        F.when(F.col("status") != 200, "error")
        .when(results.isNull(), "malformed")
        .when(F.size(results) == 0, "empty")
        .when(F.coalesce(F.col("_env.total_count"), F.lit(0)) > F.size(results), "short")
        .when(outside, "outside")
    )
    return env.select("request_id", "perimetre", "window_end", "status", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def with_cutoffs(responses: DataFrame, series: DataFrame) -> DataFrame:
    """Each call with the end of the last settled hour at its fetch time, in the area's zone."""
    zoned = with_area(responses, series)
    return zoned.select(
        "request_id", "perimetre", "fetched_at", timeops.settlement_cutoff(F.col("fetched_at"), F.col("_zone")).alias("cutoff")
    )


def pick_response(responses: DataFrame, latest: bool = True) -> DataFrame:
    """One status-200 response per (perimetre, window_end).

    ``latest`` keeps the last fetch (ties: greater request_id); otherwise the
    first to arrive (ties: smaller request_id).  A partial aggregate, so
    refetches are reduced before the shuffle.
    """
    ok = responses.where(F.col("status") == 200)
    order = F.struct("fetched_at", "request_id", "window_start", "body")
    agg = F.max(order) if latest else F.min(order)
    return ok.groupBy("perimetre", "window_end").agg(agg.alias("_p")).select(
        "perimetre",
        "window_end",
        F.col("_p.window_start").alias("window_start"),
        F.col("_p.request_id").alias("request_id"),
        F.col("_p.body").alias("body"),
    )


def records_of(picked: DataFrame) -> DataFrame:
    """Records of picked responses with their UTC instant, in window order."""
    rows = picked.select(
        "request_id",
        "perimetre",
        "window_start",
        "window_end",
        F.explode(F.from_json("body", ENVELOPE)["results"]).alias("_r"),
    )
    typed = rows.select("request_id", "perimetre", "window_start", "window_end", *_typed_record("_r"))
    return typed.withColumn("event_time", timeops.parse_offset_label(F.col("date_heure")))


def scan_records(responses: DataFrame, start: Column, end: Column) -> DataFrame:
    """All records of windows inside [start, end], from the latest fetch of each window."""
    inside = responses.where((F.col("window_start") >= start) & (F.col("window_end") <= end))
    recs = records_of(pick_response(inside))
    recs = recs.where(timeops.in_range(F.col("event_time"), F.col("window_start"), F.col("window_end")))
    return recs.select("request_id", "perimetre", "event_time", *FIELD_NAMES)


def increment_messages(responses: DataFrame, series: DataFrame, since: Column, cutoff: Column, latest: bool = True) -> DataFrame:
    """Keyed messages for every settled hour H with ``since < H <= cutoff``.

    For each area and hour the chosen response's records with
    ``H - 1h < t <= H`` become messages keyed ``perimetre|label``, the label
    being the local time with offset in the area's zone.  An area or hour
    without a response gives nothing; consecutive hours neither overlap nor
    leave gaps.
    """
    hours = responses.where(
        (F.col("window_end") > since)
        & (F.col("window_end") <= cutoff)
        & (F.col("window_end") == F.date_trunc("hour", F.col("window_end")))
    )
    recs = records_of(pick_response(hours, latest=latest))
    recs = recs.where(timeops.in_hour_ending(F.col("event_time"), F.col("window_end")))
    zoned = with_area(recs, series)
    label = timeops.offset_label(F.col("event_time"), F.col("_zone"))
    return zoned.select(
        "perimetre",
        "event_time",
        F.concat(F.col("perimetre"), F.lit("|"), label).alias("key"),
        record_json(label).alias("value"),
    )


def record_revisions(responses: DataFrame, series: DataFrame, published: DataFrame) -> DataFrame:
    """Messages for the records that were never published, or that differ from what was last published.

    Responses count in the order in which they were fetched (ties: smaller
    request_id first).  Within one, only records inside its window count, and
    of records with the same instant the last.  ``published`` holds the last
    ``revision`` and ``measures`` of each (perimetre, event_time).
    """
    ok = responses.where(F.col("status") == 200)
    rows = ok.select("request_id", "perimetre", "window_start", "window_end", "fetched_at", F.posexplode(F.from_json("body", ENVELOPE)["results"]).alias("pos", "_r"))
    typed = rows.select("*", timeops.parse_offset_label(F.col("_r.date_heure")).alias("event_time"), F.struct(*_typed_record("_r")[1:]).alias("measures"))
    inside = typed.where(timeops.in_range(F.col("event_time"), F.col("window_start"), F.col("window_end")))
    key, order = ["perimetre", "event_time"], ["fetched_at", "request_id"]
    last = F.max(F.struct("pos", "measures"))["measures"].alias("measures")
    records = inside.groupBy(*key, *order).agg(last)
    before = published.select(*key, F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("long").alias("request_id"), "measures")
    changed = ordered.run_starts(records.unionByName(before), key, order, "measures").where(F.col("request_id").isNotNull())
    numbered = ordered.position_in_group(changed, key, order, "nth").join(published.select(*key, "revision"), key, "left")
    zoned = with_area(numbered, series)
    label = timeops.offset_label(F.col("event_time"), F.col("_zone"))
    return zoned.select(
        "request_id",
        *key,
        (F.coalesce("revision", F.lit(0)) + F.col("nth") + 1).cast("int").alias("revision"),
        F.concat(F.col("perimetre"), F.lit("|"), label).alias("key"),
        F.to_json(F.struct(label.alias("date_heure"), "measures.*"), {"ignoreNullFields": "false"}).alias("value"),
        "measures",
    )


def hour_floor_cutoff(now: Column) -> Column:
    """``now`` floored to the UTC hour, minus one hour."""
    return F.date_trunc("hour", now) - F.expr("INTERVAL 1 HOUR")


def window_gaps(responses: DataFrame) -> DataFrame:
    """Hours no successful call covered between two covered windows of an area."""
    windows = responses.where(F.col("status") == 200).select("perimetre", "window_start", "window_end").distinct()
    prev = ordered.previous_in_group(windows, ["perimetre"], ["window_end", "window_start"], ["window_end"])
    gaps = prev.where(F.col("_has_prev") & (F.col("window_start") > F.col("_prev_window_end")))
    span = F.unix_micros("window_start") - F.unix_micros("_prev_window_end")
    return gaps.select(
        "perimetre",
        F.col("_prev_window_end").alias("gap_start"),
        F.col("window_start").alias("gap_end"),
        F.floor(span / F.lit(3_600_000_000)).cast("long").alias("missing_hours"),
    )
