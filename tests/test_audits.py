"""Log audits against their reference SQL, and the sketches against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from wattline.plans import audit_jobs, common

AUDITS = [
    "key_collision_audit",
    "ambiguous_label_audit",
    "revision_history",
    "revision_deltas",
    "late_arrival_profile",
    "duplicate_message_report",
    "out_of_order_timestamps",
    "live_data_accuracy",
    "order_by_time",
]


@pytest.mark.parametrize("name", AUDITS)
def test_audit(spark, odd, name):
    assert_same(getattr(audit_jobs, name)(spark, odd), odd, name)


def _rank_ok(values, v, q, n):
    """Rank within 1% of n of the target, or the nearest rank any value reaches when none can."""

    def gap(x):
        return abs(sum(1 for y in values if y <= x) - q * n)

    best = min(gap(x) for x in set(values))
    return gap(v) <= max(0.01 * n, best) + 1e-9


def test_lateness_quantiles_meet_rank_bound(spark, medium):
    got = {r["perimetre"]: r for r in audit_jobs.lateness_quantiles_approx(spark, medium).collect()}
    rows = (
        common.decoded_messages(spark, medium)
        .select("perimetre", ((F.unix_micros("timestamp") - F.unix_micros("event_time")) / 1e6).alias("d"))
        .collect()
    )
    delays: dict[str, list[float]] = {}
    for r in rows:
        delays.setdefault(r["perimetre"], []).append(r["d"])
    assert set(got) == set(delays)
    for area, values in delays.items():
        n = len(values)
        assert got[area]["messages"] == n
        for q, col in [(0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")]:
            assert _rank_ok(values, got[area][col], q, n), (area, col)


def test_distinct_instants_exact_when_small(spark, medium):
    got = {r["perimetre"]: r["distinct_instants"] for r in audit_jobs.distinct_instants_approx(spark, medium).collect()}
    exact = {
        r["perimetre"]: r["n"]
        for r in common.decoded_messages(spark, medium)
        .groupBy("perimetre")
        .agg(F.count_distinct("event_time").alias("n"))
        .collect()
    }
    assert got == exact


def test_distinct_sketch_estimates_large_counts(spark):
    from wattline.operators import audits

    # Made-up instants for one area, far more than the sketch keeps.
    df = spark.range(200_000).select(
        F.lit("a").alias("perimetre"), F.timestamp_seconds(F.col("id") * 900).alias("event_time")
    )
    est = audits.distinct_instants_approx(df).collect()[0]["distinct_instants"]
    assert abs(est - 200_000) / 200_000 < 0.05


def test_demand_quantiles_meet_rank_bound(spark, medium):
    from wattline.plans import report_jobs

    got = report_jobs.demand_quantiles_approx(spark, medium).collect()
    state = common.state_rows(spark, medium).where(F.col("consommation").isNotNull())
    rows = state.select("perimetre", F.trunc(F.to_date("event_time"), "month").alias("m"), "consommation").collect()
    groups: dict[tuple, list[int]] = {}
    for r in rows:
        groups.setdefault((r["perimetre"], r["m"]), []).append(r["consommation"])
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r["perimetre"], r["month"])]
        assert r["readings"] == len(values)
        for q, col in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
            assert r[col] in values and _rank_ok(values, r[col], q, len(values))
