"""Decode keyed JSON messages into typed records, with a reason for every rejection.

A message is the log row ``(topic, partition, offset, timestamp, key, value)``
where ``key`` is ``perimetre|label`` and ``value`` is one JSON object of the
37 record fields.  Decoding is one projection over the log: the value is
parsed into the record's fields, the names of its members are read, the area's zone is joined from the catalogue,
and each field is coerced to its declared type.  Nothing
here stops on a bad message; ``reason`` says why a row is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from wattline.functions import numbers, timeops
from wattline.schema import (
    FIELD_NAMES,
    INT_MEASURES,
    MEASURES,
    RECORD_FIELDS,
    TEXT_LIMIT,
    TEXT_MEASURES,
)

MESSAGE_MAP = "map<string,string>"
RECORD_TEXT = StructType([StructField(n, StringType(), True) for n in FIELD_NAMES])

# Rejection reasons, in the order the checks apply.
MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
BAD_KEY = "bad_key"
BAD_VALUE = "bad_value"


def area_attributes(series: DataFrame) -> DataFrame:
    """The catalogue columns jobs join on: zone (defaulted) and reading step."""
    return series.select(
        F.col("perimetre").alias("_area"),
        F.col("time_zone").alias("_zone"),
        F.col("step_minutes").alias("_step"),
        F.col("kind").alias("_kind"),
    )


def with_area(df: DataFrame, series: DataFrame, area_col: str = "perimetre") -> DataFrame:
    """Left-join the area's zone, step and kind onto ``df`` by exact ``perimetre``.

    The catalogue has one row per area.  Spark broadcasts it when its size is
    under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles
    both sides, with AQE splitting a hot area's partition.
    """
    attrs = area_attributes(series)
    joined = df.join(attrs, df[area_col] == attrs["_area"], "left")
    return joined.drop("_area").withColumn("_zone", timeops.zone_or_default(F.col("_zone")))


def decode_log(
    log: DataFrame,
    series: DataFrame,
    nan: str = "null",
    allow_unknown: bool = False,
    keep: dict[str, Column] | None = None,
) -> DataFrame:
    """Every log row with its decoded record, ``status`` and ``reason``.

    Columns: topic, partition, offset, timestamp, key_text, value_text,
    perimetre, date_heure, event_time, the 36 measures, status, reason.
    Valid rows have every value; rejected rows keep their raw text.

    A bare ``NaN`` reads as null (``nan="null"``), since zeros would distort
    means; ``nan="zero"`` reads it the way a default JSON mapper does: 0 in
    integer fields and the text ``NaN`` in text fields.

    ``allow_unknown`` accepts members that the record lacks.  ``keep`` adds
    columns, by name, made from the log's own columns.

    The work is split into narrow projections (raw text, then values, then
    flags) so each field is trimmed and parsed once and the generated code
    of every stage stays small enough for whole-stage code generation.
    """
    base = [*BASE_COLUMNS, *(keep or {})]
    parsed = log.select(
        *[c.alias(name) for name, c in (keep or {}).items()],
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
    ).select(
        "*",
        F.coalesce(F.is_valid_utf8("value_text"), F.lit(False)).alias("_utf8"),
        _elements(F.col("value_text")).alias("_e"),
        _member_names(F.col("value_text")).alias("_names"),
        F.when(F.instr("key_text", "|") > 0, F.substring_index("key_text", "|", 1)).alias("perimetre"),
    )
    parsed = with_area(parsed, series).drop("_step", "_kind")
    rec = F.get("_e", 0)
    known = F.array(*[F.lit(n) for n in FIELD_NAMES])

    # Stage 1: member texts as parsed (a bare NaN reads as null).  Fields
    # come from a struct parse, which is much cheaper than map lookups; the
    # names of the members are read on their own.
    def member(name: str, kind: str) -> Column:
        if nan == "zero" and name != "date_heure":
            return F.when(rec[name] == F.lit(numbers.BARE_NAN), F.lit("0" if kind == "int" else "NaN")).otherwise(
                rec[name]
            )
        return F.when(rec[name] != F.lit(numbers.BARE_NAN), rec[name])

    raw = [member(n, k).alias(f"_r_{n}") for n, k in RECORD_FIELDS]
    stage1 = parsed.select(
        *base,
        "_zone",
        (~F.col("_utf8") | F.col("_names").isNull() | ~_one_object(F.col("value_text"), F.col("_e"))).alias("_malformed"),
        F.lit(False).alias("_unknown")
        if allow_unknown
        else F.coalesce((F.col("_names") != known) & (F.size(F.array_except(F.col("_names"), known)) > 0), F.lit(False)).alias("_unknown"),
        *raw,
    ).withColumn("_plain", numbers.are_plain([F.col(f"_r_{n}") for n in INT_MEASURES]))

    # Stage 2: typed values and the wall time of labels without offset.
    label = F.col("_r_date_heure")
    values = [
        (
            numbers.int_from_text(F.col(f"_r_{n}"), F.col("_plain"))
            if k == "int"
            else F.col(f"_r_{n}")
        ).alias(n)
        for n, k in RECORD_FIELDS[1:]
    ]
    stage2 = stage1.select(
        *base,
        "_zone",
        "_malformed",
        "_unknown",
        *[f"_r_{n}" for n in INT_MEASURES],
        label.alias("date_heure"),
        timeops.parse_offset_label(label).alias("_at"),
        timeops.parse_wall_time(label).alias("_wall"),
        *values,
    )

    # Stage 3: instant of local labels; skipped wall times give null.
    stage3 = stage2.withColumn("_inst", F.to_utc_timestamp("_wall", F.col("_zone")))
    event_time = F.coalesce(
        F.col("_at"),
        F.when(F.from_utc_timestamp(F.col("_inst"), F.col("_zone")) == F.col("_wall"), F.col("_inst")),
    )
    # One small predicate for all integer fields, and one for all text fields,
    # keep the generated code compact.
    bad_int = numbers.any_unread({n: F.col(f"_r_{n}") for n in INT_MEASURES})
    long_text = F.greatest(*[F.length(n) for n in TEXT_MEASURES]) > TEXT_LIMIT
    bad_value = bad_int | F.coalesce(long_text, F.lit(False))
    stage4 = stage3.select(
        *base,
        "_malformed",
        "_unknown",
        "date_heure",
        event_time.alias("event_time"),
        *MEASURES,
        bad_value.alias("_bad_value"),
    )
    bad_key = F.col("perimetre").isNull() | F.col("date_heure").isNull() | F.col("event_time").isNull()
    reason = (
        F.when(F.col("_malformed"), F.lit(MALFORMED))
        .when(F.col("_unknown"), F.lit(UNKNOWN_FIELD))
        .when(bad_key, F.lit(BAD_KEY))
        .when(F.col("_bad_value"), F.lit(BAD_VALUE))
    )
    checked = F.struct(
        *base,
        "date_heure",
        "event_time",
        *MEASURES,
        F.when(reason.isNull(), F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
    )
    # Emitting the row through a generator ends the decoder's expression
    # tree: filters on its output (status, measures, instants) stay above it
    # instead of being rewritten into the parsing expressions below.
    return stage4.select(F.inline(F.array(checked)))


def _member_names(text: Column) -> Column:
    """Names of the members of the object in ``text``; null if there is none.

    Reading the names alone is cheaper than a parse, but refuses what only the
    parser of records accepts, such as a bare ``NaN``.
    """
    return F.coalesce(F.json_object_keys(text), F.map_keys(F.from_json(text, MESSAGE_MAP)))


def _elements(text: Column) -> Column:
    """The record in ``text`` and an empty one, parsed as one array.

    On its own, the parser stops after the first object and ignores the rest.
    Put into an array before an empty object, anything but one object gives
    another number of elements than two.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), ArrayType(RECORD_TEXT))


def _one_object(text: Column, elements: Column) -> Column:
    """Text that is one JSON object and nothing else."""
    braced = lambda t: t.startswith("{") & t.endswith("}")
    # Stripping reads the whole text, which few messages need.
    return F.coalesce((braced(text) | braced(numbers.strip_blanks(text))) & (F.size(elements) == 2), F.lit(False))


BASE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key_text", "value_text", "perimetre"]


def validate(decoded: DataFrame, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Split checked rows into (valid, rejected); ``on_error="fail"`` stops the job at the first rejection."""
    if on_error == "fail":
        stop = F.when(
            F.col("status") == "rejected", F.raise_error(F.concat(F.lit("rejected message: "), F.col("reason")))
        )
        # Once every row passes the check all rows are valid, so the check is
        # the only filter; nothing can reorder it behind a status filter.
        checked = decoded.where(stop.isNull())
        return checked, checked.limit(0)
    return valid(decoded), rejected(decoded)


def valid(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") == "valid")


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") == "rejected")


def without_valid_text(decoded: DataFrame) -> DataFrame:
    """Checked rows that keep their raw value only if they were rejected, which makes them much smaller to store."""
    return decoded.withColumn("value_text", F.when(F.col("status") == "rejected", F.col("value_text")))


def validation_outcomes(decoded: DataFrame) -> DataFrame:
    """One row per log row: position, status and the first failing check."""
    return decoded.select("topic", "partition", "offset", "status", "reason")


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    """Rejected messages with their raw text and reason."""
    return rejected(decoded).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key_text").alias("key"),
        F.col("value_text").alias("value"),
        "reason",
    )


def event_times(decoded: DataFrame) -> DataFrame:
    return valid(decoded).select("topic", "partition", "offset", "perimetre", "date_heure", "event_time")


def coerced_measures(decoded: DataFrame) -> DataFrame:
    return valid(decoded).select("topic", "partition", "offset", *MEASURES)


def decoded_messages(decoded: DataFrame) -> DataFrame:
    """Valid messages as typed records with area, instant and log position."""
    return valid(decoded).select(
        "topic", "partition", "offset", "timestamp", "perimetre", "event_time", *FIELD_NAMES
    )


def conform(decoded: DataFrame) -> DataFrame:
    """Exactly the 37 record columns in declared order."""
    return valid(decoded).select(*FIELD_NAMES)


def text_measure_numbers(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Numeric ``<name>_mw`` views of the six text measures ('ND', '' and null give null)."""
    keep = keep if keep is not None else ["topic", "partition", "offset"]
    return df.select(
        *keep, *[numbers.int_from_text(F.col(n)).alias(f"{n}_mw") for n in TEXT_MEASURES]
    )


def measure_number(name: str) -> Column:
    """A measure as an integer column: integer measures as they are, text measures parsed."""
    if name in INT_MEASURES:
        return F.col(name)
    return numbers.int_from_text(F.col(name))
