"""Published corrections against a plain replay of the responses; bulk files against the index."""

from __future__ import annotations

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from wattline.plans import api_jobs, common, state_jobs
from wattline.operators import encode, responses
from wattline.schema import FIELD_NAMES, MEASURES
from wattline.sinks import bulk_requests
from wattline.sources.tables import read_table


def _replay(spark, folder) -> set[tuple]:
    """(request, area, instant, revision, measures) by walking through the responses one after another."""
    calls = {r["request_id"]: r for r in read_table(spark, folder, "grid_responses").drop("body").collect()}
    records: dict[int, dict] = {}
    for r in responses.unnest_results(read_table(spark, folder, "grid_responses")).orderBy("position").collect():
        label = r["date_heure"]
        at = datetime.fromisoformat(label).replace(tzinfo=None) if label else None
        call = calls[r["request_id"]]
        if at and call["window_start"] < at <= call["window_end"]:
            records.setdefault(r["request_id"], {})[at] = tuple(r[m] for m in MEASURES)
    last: dict[tuple, tuple] = {}
    out = set()
    for call in sorted(calls.values(), key=lambda c: (c["fetched_at"], c["request_id"])):
        for at, measures in records.get(call["request_id"], {}).items():
            revision, known = last.get((call["perimetre"], at), (0, None))
            if measures != known:
                last[call["perimetre"], at] = revision + 1, measures
                out.add((call["request_id"], call["perimetre"], at, revision + 1, measures))
    return out


def _published(rows) -> set[tuple]:
    values = lambda r: tuple(json.loads(r["value"])[m] for m in MEASURES)
    return {(r["request_id"], r["perimetre"], r["event_time"], r["revision"], values(r)) for r in rows.collect()}


def test_corrections_equal_a_replay_also_after_a_stop(spark, odd, tmp_path):
    want = _replay(spark, odd)
    assert any(revision > 1 for _, _, _, revision, _ in want)
    assert _published(api_jobs.hourly_publisher(spark, odd)) == want
    calls, series = read_table(spark, odd, "grid_responses"), common.series(spark, odd)
    middle = calls.select(F.percentile_approx(F.unix_micros("fetched_at"), 0.5)).first()[0]
    target = str(tmp_path / "published")
    api_jobs.publish_revisions(spark, calls.where(F.unix_micros("fetched_at") <= middle), series, target)
    assert _published(api_jobs.publish_revisions(spark, calls, series, target)) == want
    problems = spark.read.parquet(os.path.join(target, "problems"))
    assert problems.where("problem = 'error'").count() == calls.where("status != 200").count()


def test_bulk_files_hold_the_index(spark, odd, tmp_path):
    index = encode.index_documents(common.state_rows(spark, odd)).persist()
    want = {r["id"]: (r["version"], json.loads(r["source"])) for r in index.collect()}
    target = str(tmp_path / "bulk")
    bulk_requests.write_bulk_files(index, target, most_bytes=20_000)
    sizes = [os.path.getsize(os.path.join(target, f)) for f in os.listdir(target) if f.endswith(".txt")]
    assert len(sizes) > 1 and max(sizes) <= 20_000
    for rows in (bulk_requests.read_bulk_files(spark, target), state_jobs.bulk_index_requests(spark, odd)):
        found = rows.collect()
        assert len(found) == len(want)
        for r in found:
            version, source = want[r["id"]]
            assert json.loads(r["source"]) == source and set(FIELD_NAMES) < set(source)
            assert json.loads(r["action"]) == {"index": {"_index": "consumption", "_id": r["id"], "version": version, "version_type": "external_gte"}}
    index.unpersist()
