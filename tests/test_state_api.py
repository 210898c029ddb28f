"""Delivery, API-response and state-table jobs against their reference SQL; message round trips."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from wattline.operators import changelog, encode, records, responses
from wattline.plans import api_jobs, common, delivery_jobs, state_jobs
from wattline.sources.tables import read_table

JOBS = [
    (delivery_jobs, "delivery_report"),
    (delivery_jobs, "delivery_reconciliation"),
    (state_jobs, "format_offset_key"),
    (state_jobs, "format_local_key"),
    (state_jobs, "filter_increment"),
    (state_jobs, "upsert_state_table"),
    (api_jobs, "settlement_cutoff"),
    (api_jobs, "increment_window_audit"),
]


def test_encoded_messages_decode_to_the_same_rows(spark, odd):
    state = common.state_rows(spark, odd)
    messages = encode.encode_messages(state)
    log = messages.select(
        F.lit("t").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )
    decoded = records.decode_log(log, common.series(spark, odd))
    assert decoded.where(F.col("status") != "valid").count() == 0
    again = records.decoded_messages(decoded).select("perimetre", "event_time", *[c for c in state.columns if c in records.FIELD_NAMES])
    original = state.select(*again.columns)
    assert again.exceptAll(original).count() == 0 and original.exceptAll(again).count() == 0


def test_index_documents_one_per_key_with_winning_version(spark, odd):
    docs = state_jobs.index_documents(spark, odd)
    assert docs.count() == docs.select("id").distinct().count() == common.state_rows(spark, odd).count()
    row = docs.orderBy("id").first()
    source = json.loads(row["source"])
    assert set(source) == {"perimetre", "event_time", *records.FIELD_NAMES}
    assert row["id"] == f"{source['perimetre']}|{source['event_time']}"


def test_merge_is_idempotent_and_order_free(spark, odd):
    decoded = common.decoded_messages(spark, odd)
    rows = changelog.with_seq(decoded)
    full = changelog.latest_rows(rows, changelog.STATE_KEY)
    a, b = rows.randomSplit([0.5, 0.5], seed=7)
    merged = changelog.merge_state(changelog.latest_rows(b, changelog.STATE_KEY), a)
    twice = changelog.merge_state(merged, a)
    for df in (merged, twice):
        assert df.exceptAll(full).count() == 0 and full.exceptAll(df).count() == 0


def test_catch_up_hours_neither_overlap_nor_gap(spark, medium):
    msgs = api_jobs.hourly_catch_up(spark, medium)
    assert msgs.count() > 0
    assert msgs.groupBy("perimetre", "event_time").count().where("count > 1").count() == 0
    whole = msgs.count()
    first = api_jobs.hourly_catch_up(spark, medium, now="2024-07-01T00:59:00Z").count()
    rest = api_jobs.hourly_catch_up(spark, medium, since="2024-06-30T23:00:00Z").count()
    assert first + rest == whole


def test_hourly_publisher_resumes_without_repeats(spark, medium):
    import os

    from wattline import session

    target = os.path.join(session.new_work_dir(spark, "hourly-test"), "published")
    api_jobs.publish_hourly(spark, medium, target, now="2024-07-01T00:59:00Z")
    api_jobs.publish_hourly(spark, medium, target, now="2024-07-01T00:59:00Z")
    stored = api_jobs.publish_hourly(spark, medium, target, now=api_jobs.CATCH_UP_NOW)
    expected = api_jobs.hourly_catch_up(spark, medium)
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_late_responses_are_published_once(spark, medium, tmp_path):
    whole = read_table(spark, medium, "grid_responses")
    area = whole.where("status = 200").groupBy("perimetre").count().orderBy(F.desc("count"), "perimetre").first()[0]
    late = (F.col("perimetre") == area) & (F.hour("window_end") % 2 == 0)
    for name, rows in (("early", whole.where(~late)), ("all", whole)):
        rows.write.parquet(str(tmp_path / name / "grid_responses.parquet"))
        read_table(spark, medium, "grid_series").write.parquet(str(tmp_path / name / "grid_series.parquet"))
    target = str(tmp_path / "published")
    first = api_jobs.hourly_catch_up(spark, str(tmp_path / "early"), target=target).count()
    for _ in range(2):
        stored = api_jobs.hourly_catch_up(spark, str(tmp_path / "all"), target=target)
    cutoff = F.to_timestamp(F.lit("2024-12-31T23:00:00Z"))
    expected = responses.increment_messages(
        whole, common.series(spark, medium), F.to_timestamp(F.lit(api_jobs.CATCH_UP_SINCE)), cutoff
    )
    assert first < expected.count()
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()
