"""The state table in buckets: what a merge rewrites, what it leaves, and retried batches."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from wattline.operators import changelog
from wattline.plans import common, state_jobs
from wattline.sinks import state_buckets


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _files(path):
    out = {}
    for folder, _, names in os.walk(path):
        for name in names:
            if name.endswith(".parquet"):
                with open(os.path.join(folder, name), "rb") as f:
                    out[os.path.relpath(os.path.join(folder, name), path)] = f.read()
    return out


def test_report_and_table_follow_the_log(spark, odd, tmp_path):
    target = str(tmp_path / "table")
    report = state_jobs.bucketed_state_table(spark, odd, target=target).collect()
    rows = changelog.with_seq(common.decoded_messages(spark, odd))
    state = changelog.latest_rows(rows, changelog.STATE_KEY)
    assert _same(state_buckets.read_buckets(spark, target).select(*state.columns), state)

    earlier = changelog.latest_rows(rows.where(F.col("seq_ts") < F.to_timestamp(F.lit(state_jobs.BUCKET_SPLIT))), changelog.STATE_KEY)
    position = lambda r: (r["seq_ts"], r["seq_partition"], r["seq_offset"])
    before = {(r["perimetre"], r["event_time"]): position(r) for r in earlier.collect()}
    want: dict[tuple, list[int]] = {}
    for r in state.collect():
        counts = want.setdefault((r["perimetre"], r["event_time"].date()), [0, 0, 0])
        old = before.get((r["perimetre"], r["event_time"]))
        counts[0] += 1
        counts[1] += old is None
        counts[2] += old is not None and old != position(r)
    assert {(r["perimetre"], r["day"]): [r["rows"], r["inserted"], r["replaced"]] for r in report} == want
    changed = {(r["day"], r["bucket"]) for r in report if r["inserted"] + r["replaced"]}
    assert all(r["rewritten"] == ((r["day"], r["bucket"]) in changed) for r in report)
    assert len({(r["perimetre"], r["bucket"]) for r in report}) == len({r["perimetre"] for r in report})


def test_a_revision_rewrites_one_bucket_and_an_old_one_none(spark, odd, tmp_path):
    target = str(tmp_path / "table")
    state = common.state_rows(spark, odd).persist()
    state_buckets.merge_into_buckets(spark, state, target, str(tmp_path / "first"))
    before = _files(target)
    one = state.orderBy("event_time", "perimetre").limit(1)
    older = one.withColumn("seq_offset", F.col("seq_offset") - 1)
    assert state_buckets.merge_into_buckets(spark, older, target, str(tmp_path / "older")).isEmpty()
    assert _files(target) == before

    newer = one.withColumn("seq_offset", F.col("seq_offset") + 1).persist()
    for _ in range(2):
        winners = state_buckets.merge_into_buckets(spark, newer, target, str(tmp_path / "newer")).collect()
        assert [r["change"] for r in winners] == ["replaced"]
        after = _files(target)
        touched = {os.path.dirname(n) for n in before.keys() ^ after.keys()}
        assert touched == {f"day={winners[0]['day']}/bucket={winners[0]['bucket']}"}
        assert all(after[n] == before[n] for n in before.keys() & after.keys())
    assert state_buckets.read_buckets(spark, target).count() == state.count()
