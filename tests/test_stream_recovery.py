"""Streams that stop at a bad moment go on to the right state; a growing record keeps its columns."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import StreamingQueryException

from wattline.operators import records
from wattline.plans import common
from wattline.schema import FIELD_NAMES, LOG_SCHEMA_DDL
from wattline.sources.message_log import HEADERS_DDL, read_message_stream
from wattline.sources.tables import read_series, read_table
from wattline.streaming import evolving, ingest, views


@pytest.mark.parametrize("moment", ["after the merge", "before the days are replaced"])
def test_latest_rows_survive_a_stop(spark, small, tmp_path, monkeypatch, moment):
    read_table(spark, small, "grid_log").repartition(2).write.parquet(str(tmp_path / "log"))
    merge = ingest.merge_into_state

    def stopped(spark, table, batch, staging, *args, **kw):
        def stop(staged):
            raise OSError("made-up failure before the days are replaced")

        merge(spark, table, batch, staging, *([stop] if moment.startswith("before") else []))
        raise OSError("made-up failure after the merge")

    run = lambda: views.stream_latest(
        spark, str(tmp_path / "log"), read_series(spark, small), str(tmp_path / "table"), str(tmp_path / "checkpoint"), max_files_per_trigger=1
    )
    monkeypatch.setattr(ingest, "merge_into_state", stopped)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(ingest, "merge_into_state", merge)
    got, want = run(), common.state_rows(spark, small)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_latest_rows_of_a_batch_are_computed_once(spark, small, tmp_path, monkeypatch):
    read_table(spark, small, "grid_log").repartition(1).write.parquet(str(tmp_path / "log"))
    stored, merge = [], ingest.merge_into_state
    monkeypatch.setattr(ingest, "merge_into_state", lambda spark, table, batch, staging: stored.append(batch.is_cached) or merge(spark, table, batch, staging))
    views.stream_latest(spark, str(tmp_path / "log"), read_series(spark, small), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    assert stored and all(stored)


def _message(offset: int, hour: int, version: str | None, **members) -> tuple:
    """A made-up message of one area."""
    record = {n: 1 for n in FIELD_NAMES} | {"date_heure": f"2024-01-15 {hour}:00:00+01:00"} | members
    headers = [("trace", b"x"), ("schema-version", b"0"), ("schema-version", version.encode())] if version else None
    return "t", 0, offset, None, 0, b"a|x", json.dumps(record).encode(), headers


def test_new_members_become_columns(spark, tmp_path):
    series = spark.createDataFrame([("a", "Europe/Paris", 15, "zone")], "perimetre STRING, time_zone STRING, step_minutes INT, kind STRING")
    parts = [
        [_message(0, 10, "1"), _message(1, 11, None), ("t", 0, 2, None, 0, b"a|x", b"{", None)],
        [_message(3, 11, "3", hydrogene=7, taux_co2=12.5), _message(4, 12, "3", Qualite=" ok ", hydrogene=float("nan"))],
        [_message(5, 12, "1")],
    ]
    for part in parts:
        rows = spark.createDataFrame(part, f"{LOG_SCHEMA_DDL}, {HEADERS_DDL}")
        rows.selectExpr("* except (timestamp)", "timestamp_seconds(offset) AS timestamp").write.mode("append").parquet(str(tmp_path / "log"))
        stream = read_message_stream(spark, str(tmp_path / "log"), headers=True)
        evolving.start_evolving_ingest(stream, series, str(tmp_path / "table"), str(tmp_path / "checkpoint")).awaitTermination()
        if part is parts[1]:
            middle = evolving.EvolvingTable(spark, str(tmp_path / "table")).read().orderBy("event_time").collect()
            assert [(r["schema_version"], r["hydrogene"], r["qualite"], r["taux_co2"]) for r in middle] == [
                ("1", None, None, 1.0), ("3", "7", None, 12.5), ("3", None, " ok ", 1.0)
            ]
    table = evolving.EvolvingTable(spark, str(tmp_path / "table"))
    rows = table.read().orderBy("event_time").collect()
    assert table.added() == ["hydrogene", "qualite"]
    assert [(r["schema_version"], r["hydrogene"], r["qualite"]) for r in rows] == [("1", None, None), ("3", "7", None), ("1", None, None)]
    assert [r["reason"] for r in ingest.read_quarantine(spark, table.targets).collect()] == [records.MALFORMED]
