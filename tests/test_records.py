"""Decoding edge cases on made-up messages: NaN handling, numbers as text, keys and labels."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from wattline.functions import numbers
from wattline.operators import records
from wattline.schema import FIELD_NAMES

SERIES = "perimetre STRING, time_zone STRING, step_minutes INT, kind STRING"


def _record(**overrides):
    rec = {n: 1 for n in FIELD_NAMES}
    rec["date_heure"] = "2024-01-15 10:00:00+01:00"
    rec.update(overrides)
    return rec


def _log(spark, messages):
    # Made-up log rows for the test: (key, value text).
    rows = [("t", 0, i, None, 0, k.encode() if k is not None else None, v.encode()) for i, (k, v) in enumerate(messages)]
    df = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestamp_type INT, key BINARY, value BINARY")
    return df.withColumn("timestamp", F.current_timestamp())


def _series(spark):
    return spark.createDataFrame([("a", "Europe/Paris", 15, "zone"), ("k", "Asia/Kolkata", 15, "zone")], SERIES)


def _decode(spark, messages, **kw):
    return records.decode_log(_log(spark, messages), _series(spark), **kw).orderBy("offset").collect()


def test_numbers_in_every_form(spark):
    text = json.dumps(_record(consommation="12.0", prevision_j1=-12.7, prevision_j=" 7 ", fioul="", eolien_offshore=410.0))
    (row,) = _decode(spark, [("a|x", text)])
    assert row["status"] == "valid"
    assert (row["consommation"], row["prevision_j1"], row["prevision_j"], row["fioul"]) == (12, -12, 7, None)
    assert row["eolien_offshore"] == "410.0"


def test_bare_nan_reads_as_null_or_zero(spark):
    text = json.dumps(_record()).replace('"consommation": 1', '"consommation": NaN').replace(
        '"eolien_offshore": 1', '"eolien_offshore": NaN'
    )
    (default,) = _decode(spark, [("a|x", text)])
    assert default["status"] == "valid" and default["consommation"] is None and default["eolien_offshore"] is None
    (compat,) = _decode(spark, [("a|x", text)], nan="zero")
    assert compat["consommation"] == 0 and compat["eolien_offshore"] == "NaN"


@pytest.mark.parametrize(
    "key,value,reason",
    [
        ("a|x", "", "malformed"),
        ("a|x", "null", "malformed"),
        ("a|x", "[1]", "malformed"),
        ("a|x", '{"consommation": 1}{"consommation": 2}', "malformed"),
        ("a|x", '{"consommation": 1} trailing }', "malformed"),
        ("a|x", '{"consommation": 1}]', "malformed"),
        ("a|x", '{"consommation": 1}] {"consommation": 2}', "malformed"),
        ("a|x", '{"date_heure": "2024-01-15 10:00:00+01:00", "consommation": 1', "malformed"),
        ("a|x", json.dumps(_record(nature="live")), "unknown_field"),
        (None, json.dumps(_record()), "bad_key"),
        ("no-bar", json.dumps(_record()), "bad_key"),
        ("a|x", json.dumps(_record(date_heure="2024-03-31T02:30:00")), "bad_key"),
        ("a|x", json.dumps(_record(consommation=3000000000)), "bad_value"),
        ("a|x", json.dumps(_record(consommation="ND")), "bad_value"),
        ("a|x", json.dumps(_record(eolien_offshore="9" * 300)), "bad_value"),
    ],
)
def test_rejection_reasons(spark, key, value, reason):
    (row,) = _decode(spark, [(key, value)])
    assert (row["status"], row["reason"]) == ("rejected", reason)


def test_local_labels_use_the_area_zone(spark):
    autumn = json.dumps(_record(date_heure="2024-10-27T02:15:00"))
    india = json.dumps(_record(date_heure="2024-03-26T19:45:00"))
    unknown = json.dumps(_record(date_heure="2024-01-15T10:00:00"))
    rows = _decode(spark, [("a|x", autumn), ("k|x", india), ("zz|x", unknown)])
    assert [r["event_time"].isoformat() for r in rows] == [
        "2024-10-27T00:15:00",
        "2024-03-26T14:15:00",
        "2024-01-15T09:00:00",
    ]


def test_fail_mode_stops_on_a_rejection(spark):
    decoded = records.decode_log(_log(spark, [("a|x", "[1]")]), _series(spark))
    good, _ = records.validate(decoded, on_error="fail")
    with pytest.raises(Exception):
        good.collect()


def test_plain_numbers_read_as_by_the_full_pattern(spark):
    texts = ["12", "-7.9", "+1e2", "1.", ".5", "", " 8 ", "-", "e5", "1e", "1-2", "99999999999", "1e999", "1d", "NaN", "0x1p3", None]
    df = spark.createDataFrame([(t,) for t in texts], "text STRING")
    text = F.col("text")
    read = df.select("text", numbers.int_from_text(text).alias("full"), numbers.int_from_text(text, numbers.are_plain([text])).alias("quick"))
    assert read.where(~F.col("full").eqNullSafe(F.col("quick"))).collect() == []
    assert read.where("quick IS NOT NULL").count() == 6
