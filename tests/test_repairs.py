"""Readings published again from the history export, against plain Python over the same rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from wattline.operators import export
from wattline.plans import common, repair_jobs
from wattline.schema import MEASURES
from wattline.sources.tables import read_table


def _now():
    return F.to_timestamp(F.lit(repair_jobs.BACKFILL_NOW))


def _key(row):
    return row["perimetre"], row["event_time"]


def test_a_second_repair_publishes_only_what_the_ingest_rejects(spark, odd, tmp_path):
    target = str(tmp_path / "log")
    repair_jobs.repair_missing_readings(spark, odd, target=target)
    accepted = {_key(r) for r in repair_jobs._accepted(spark, odd, target).select("perimetre", "event_time").collect()}
    again = repair_jobs.repair_missing_readings(spark, odd, target=target).collect()
    assert not [r for r in again if _key(r) in accepted]


def test_settled_values_replace_others_once(spark, odd, tmp_path):
    target = str(tmp_path / "log")
    found = {_key(r): r for r in repair_jobs.publish_settled_values(spark, odd, target=target).collect()}
    state = {_key(r): [r[m] for m in MEASURES] for r in common.state_rows(spark, odd).collect()}
    lines: dict[tuple, dict] = {}
    for r in export.settled_lines(read_table(spark, odd, "grid_export"), common.series(spark, odd), _now()).collect():
        if r["nature"] in ("final", "consolidated"):
            lines.setdefault(_key(r), {}).setdefault(r["nature"], []).append([r[m] for m in MEASURES])
    want = {}
    for key, natures in lines.items():
        nature = "final" if "final" in natures else "consolidated"
        values = natures[nature]
        if any(v != values[0] for v in values):
            want[key] = (nature, "conflict", None)
        elif state.get(key) != values[0]:
            want[key] = (nature, "publish", values[0])
    assert found.keys() == want.keys() and {w[1] for w in want.values()} >= {"publish"}
    for key, (nature, outcome, values) in want.items():
        row = found[key]
        assert (row["nature"], row["outcome"]) == (nature, outcome)
        record = json.loads(row["value"]) if row["value"] else None
        assert values == (record and [record[m] for m in MEASURES])
        assert row["key"] == (record and f"{key[0]}|{record['date_heure']}")
    accepted = {_key(r) for r in repair_jobs._accepted(spark, odd, target).select("perimetre", "event_time").collect()}
    again = repair_jobs.publish_settled_values(spark, odd, target=target).where("outcome = 'publish'").collect()
    assert not [r for r in again if _key(r) in accepted]


def test_lines_that_contradict_each_other_are_reported(spark):
    # Made-up export lines: final ones that agree, final ones that do not, and consolidated ones beside a final one.
    natures = [("a", "final", 1), ("a", "final", 1), ("b", "final", 1), ("b", "final", None), ("c", "consolidated", 5), ("c", "final", 2), ("d", "live", 3)]
    lines = spark.createDataFrame(natures, "perimetre string, nature string, consommation int")
    others = [F.lit(None).cast("int").alias(m) for m in MEASURES if m != "consommation"]
    settled = lines.select("*", *others, F.to_timestamp(F.lit("2024-01-01T00:00:00Z")).alias("event_time"), F.lit("2024-01-01 01:00:00+01:00").alias("label"))
    state = settled.where("perimetre = 'a'").distinct()
    rows = {r["perimetre"]: r for r in export.settled_values(settled, state).collect()}
    assert {k: (r["nature"], r["outcome"]) for k, r in rows.items()} == {"b": ("final", "conflict"), "c": ("final", "publish")}
    assert rows["b"]["value"] is None and json.loads(rows["c"]["value"])["consommation"] == 2
