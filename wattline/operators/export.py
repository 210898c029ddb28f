"""Export lines: typing, validation, the settlement filter and the backfill messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions import numbers, timeops
from wattline.operators.records import with_area
from wattline.schema import EXPORT_COLUMNS, EXPORT_EXTRA, FIELD_NAMES, INT_MEASURES, MEASURES, RECORD_FIELDS


def exclude_columns(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Drop the named columns (exact names; unknown names are ignored), keep the rest in order."""
    names = EXPORT_EXTRA if names is None else names
    return df.select(*[c for c in df.columns if c not in set(names)])


def export_instant(df: DataFrame) -> Column:
    """The instant named by an export line's ``date_heure`` (local time with offset), or null."""
    return timeops.parse_offset_label(F.col("date_heure"))


def filter_settled(df: DataFrame, cutoff: Column) -> DataFrame:
    """Lines whose reading time is at or before ``cutoff`` (bound included)."""
    return df.where(export_instant(df) <= cutoff)


def _bad_number() -> Column:
    return reduce(lambda a, b: a | b, [numbers.int_text_is_bad(F.col(n)) for n in INT_MEASURES])


def typed_export(df: DataFrame) -> DataFrame:
    """Typed export lines with ``_bad_number`` set where an integer field is not numeric text."""
    typed = []
    for name, kind in RECORD_FIELDS[1:]:
        if kind == "int":
            typed.append(numbers.int_from_text(F.col(name)).alias(name))
        else:
            typed.append(F.when(F.col(name) != F.lit(""), F.col(name)).alias(name))
    return df.select(*EXPORT_EXTRA, "date_heure", *typed, _bad_number().alias("_bad_number"))


def rejected_lines(df: DataFrame, labelled: bool) -> DataFrame:
    """Lines as written that fail a check, with the first failing one as ``reason``.

    ``bad_number`` is an integer field without numeric text; with ``labelled``,
    a line whose ``date_heure`` names no instant is rejected as ``no_label``.
    """
    no_label = export_instant(df).isNull() if labelled else F.lit(False)
    reason = F.when(no_label, "no_label").when(_bad_number(), "bad_number")
    return df.select(*EXPORT_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def scan_typed(df: DataFrame) -> DataFrame:
    """Typed lines, without those holding non-numeric integer text."""
    return typed_export(df).where(~F.col("_bad_number")).drop("_bad_number")


def export_validation(df: DataFrame) -> DataFrame:
    """Line counts by first failing check: no_label, bad_number, repeated, else ok.

    Identical lines are grouped first (a partial aggregate), so each group
    contributes one 'ok' and its other copies as 'repeated'.
    """
    label = F.col("date_heure")
    no_label = ~F.coalesce(label.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$") & export_instant(df).isNotNull(), F.lit(False))
    groups = df.groupBy(*EXPORT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    first = F.when(no_label, "no_label").when(_bad_number(), "bad_number")
    outcomes = groups.select(
        F.inline(
            F.when(
                first.isNotNull(), F.array(F.struct(first.alias("reason"), F.col("_n").alias("lines")))
            ).otherwise(
                F.array(
                    F.struct(F.lit("ok").alias("reason"), F.lit(1).cast("long").alias("lines")),
                    F.struct(F.lit("repeated").alias("reason"), (F.col("_n") - 1).alias("lines")),
                )
            )
        )
    )
    return outcomes.groupBy("reason").agg(F.sum("lines").alias("lines")).where(F.col("lines") > 0)


def record_json(label: Column) -> Column:
    """JSON object of the 37 record fields (``date_heure`` = ``label``), nulls written as null."""
    fields = [label.alias("date_heure")] + [F.col(n) for n in FIELD_NAMES[1:]]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def settled_lines(lines: DataFrame, series: DataFrame, now: Column) -> DataFrame:
    """Typed, valid export lines up to the cutoff, with their ``event_time`` and local ``label``.

    cutoff = ``now`` floored to the hour in the area's zone, minus one hour.
    The label carries the offset in force, so the autumn hour never collides.
    """
    typed = typed_export(lines).where(~F.col("_bad_number")).drop("_bad_number")
    timed = with_area(typed.withColumn("event_time", timeops.parse_offset_label(F.col("date_heure"))), series)
    settled = timed.where(
        F.col("event_time").isNotNull() & (F.col("event_time") <= timeops.settlement_cutoff(now, F.col("_zone")))
    )
    return settled.withColumn("label", timeops.offset_label(F.col("event_time"), F.col("_zone"))).drop("_zone")


def _message_key() -> Column:
    return F.concat(F.col("perimetre"), F.lit("|"), F.col("label"))


def backfill_messages(lines: DataFrame, series: DataFrame, now: Column) -> DataFrame:
    """Keyed JSON messages for every settled, valid export line, in ascending time.

    Repeated lines and several natures of one slot all stay.
    """
    out = settled_lines(lines, series, now).select(
        "perimetre", "event_time", _message_key().alias("key"), record_json(F.col("label")).alias("value")
    )
    return out.orderBy("event_time", "key")


def settled_values(settled: DataFrame, state: DataFrame) -> DataFrame:
    """Readings whose consolidated or final values differ from the state table's, or that it lacks.

    ``settled`` comes from ``settled_lines``.  Where a reading has final lines,
    only those count.  If its counting lines agree in every measure, null being
    a value like others, ``outcome`` is ``publish`` and the row holds the
    message; else it is ``conflict``, without one.
    """
    key, measures = ["perimetre", "event_time"], F.struct(*MEASURES)
    ends = []
    for nature in ("final", "consolidated"):
        of = F.when(F.col("nature") == nature, measures)
        ends += [F.min(of).alias(f"{nature}_low"), F.max(of).alias(f"{nature}_high")]
    found = settled.where(F.col("nature").isin("final", "consolidated")).groupBy(*key).agg(F.max("label").alias("label"), *ends)
    counting = found.select(
        *key,
        "label",
        F.when(F.col("final_low").isNotNull(), "final").otherwise("consolidated").alias("nature"),
        F.coalesce("final_low", "consolidated_low").alias("low"),
        F.coalesce("final_high", "consolidated_high").alias("high"),
    )
    conflict = F.col("low") != F.col("high")
    compared = counting.join(state.select(*key, measures.alias("stored")), key, "left")
    different = compared.where(conflict | ~F.col("low").eqNullSafe(F.col("stored")))
    rows = different.select(*key, "label", "nature", conflict.alias("_conflict"), "low.*")
    return rows.select(
        *key,
        "nature",
        F.when(F.col("_conflict"), "conflict").otherwise("publish").alias("outcome"),
        F.when(~F.col("_conflict"), _message_key()).alias("key"),
        F.when(~F.col("_conflict"), record_json(F.col("label"))).alias("value"),
    )


def export_instants(lines: DataFrame, cutoff: Column) -> DataFrame:
    """Distinct (perimetre as written, instant) of export lines at or before ``cutoff``."""
    t = export_instant(lines)
    return lines.where(t <= cutoff).select("perimetre", t.alias("event_time")).distinct()


def coverage(instants: DataFrame, state: DataFrame) -> DataFrame:
    """Per area: exported instants, how many reached the state table, and how many did not."""
    present = state.select("perimetre", "event_time", F.lit(True).alias("_in"))
    joined = instants.join(present, ["perimetre", "event_time"], "left")
    return joined.groupBy("perimetre").agg(
        F.count(F.lit(1)).alias("exported"), F.count("_in").alias("in_state")
    ).withColumn("missing", F.col("exported") - F.col("in_state"))
