"""A merge that stopped while it replaced days of the state table is finished by the next attempt."""

from __future__ import annotations

import shutil

import pytest

from wattline.operators import changelog, records
from wattline.plans import common
from wattline.streaming import ingest


def test_stopped_commit_loses_no_row(spark, small, tmp_path):
    decoded = changelog.with_seq(common.decoded_messages(spark, small)).persist()
    expected = changelog.latest_rows(decoded, ["perimetre", "event_time"])
    targets = ingest.IngestTargets(str(tmp_path / "sinks"))
    ingest.ensure_state_table(spark, targets)
    ingest.merge_into_state(spark, targets.state, decoded.where("offset % 2 = 0"), f"{targets.staging}/0")

    def stop_half_way(staged):
        for row in staged.select(ingest.DAY).distinct().collect():
            shutil.rmtree(f"{targets.state}/{ingest.DAY}={row[0]}", ignore_errors=True)
        raise OSError("made-up failure after the old days were deleted")

    batch = decoded.where("offset % 2 = 1")
    with pytest.raises(OSError):
        ingest.merge_into_state(spark, targets.state, batch, f"{targets.staging}/1", stop_half_way)
    ingest.merge_into_state(spark, targets.state, batch, f"{targets.staging}/1")
    state = ingest.state_view(spark, targets)
    assert state.exceptAll(expected).isEmpty() and expected.exceptAll(state).isEmpty()
    decoded.unpersist()


def test_merge_shuffles_stored_rows_once(spark, small, tmp_path, monkeypatch):
    merges, latest_rows = [], changelog.latest_rows
    monkeypatch.setattr(changelog, "latest_rows", lambda *args: merges.append(latest_rows(*args)) or merges[-1])
    targets = ingest.IngestTargets(str(tmp_path / "sinks"))
    ingest.ensure_state_table(spark, targets)
    ingest.merge_into_state(spark, targets.state, changelog.with_seq(common.decoded_messages(spark, small)), f"{targets.staging}/0")
    plan = merges[-1]._jdf.queryExecution().executedPlan().toString()
    # The last exchange, first in the plan, already deals the rows as they are written.
    assert next(line for line in plan.splitlines() if "Exchange" in line).count("rangepartitioning") == 1


def test_only_rejected_rows_keep_their_text(spark, odd):
    decoded = common.decoded_log(spark, odd)
    kept = records.without_valid_text(decoded)
    assert kept.columns == decoded.columns
    assert kept.where("status = 'valid' AND value_text IS NOT NULL").isEmpty()
    got, want = records.quarantine_rows(kept), records.quarantine_rows(decoded)
    assert not want.isEmpty() and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
