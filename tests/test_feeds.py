"""Both feeds published, counted and ingested; the index merged by version."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from wattline.operators import encode
from wattline.plans import api_jobs, common, feed_jobs, state_jobs
from wattline.sinks import document_index
from wattline.streaming import ingest


def test_state_holds_the_hourly_message_where_there_is_one(spark, odd, tmp_path):
    root = str(tmp_path / "run")
    rows = {(r["perimetre"], r["event_time"]): r for r in feed_jobs.feeds_to_state(spark, odd, root).collect()}
    sent: dict[tuple, list] = {}
    for r in api_jobs.combine_feeds(spark, odd).where("perimetre IS NOT NULL").collect():
        sent.setdefault((r["perimetre"], r["event_time"]), []).append(r)
    assert rows.keys() <= sent.keys() and len(rows) > 0.9 * len(sent)
    assert {r["feed"] for r in rows.values()} == {"backfill", "hourly"}
    for key, row in rows.items():
        feeds = {m["feed"] for m in sent[key]}
        assert row["feed"] == ("hourly" if "hourly" in feeds else "backfill")
        assert row["messages"] == len(sent[key])
        assert row["date_heure"] in {m["key"].split("|")[1] for m in sent[key]}
    assert ingest.index_view(spark, ingest.IngestTargets(os.path.join(root, "sinks"))).count() == len(rows)


def test_index_keeps_the_higher_version(spark, odd, tmp_path):
    target = str(tmp_path / "index")
    want = state_jobs.index_documents(spark, odd, target).collect()
    state = common.state_rows(spark, odd)
    older = encode.index_documents(state, keep=["event_time"]).withColumns({"version": F.col("version") - 1, "source": F.lit("old")})
    document_index.merge_documents(spark, older, target, str(tmp_path / "older"))
    again = state_jobs.index_documents(spark, odd, target).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, want)) and len(want) == state.count()
