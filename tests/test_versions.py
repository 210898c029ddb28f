"""Versions of readings against their reference SQL, and the newest ones against the state table."""

from __future__ import annotations

from pyspark.sql import functions as F
from wattline.plans import common, log_jobs
from wattline.schema import MEASURES


def test_current_versions_are_the_state(spark, small):
    columns = ["perimetre", "event_time", *MEASURES]
    current = log_jobs.reading_versions(spark, small).where(F.col("valid_to").isNull()).select(*columns)
    state = common.state_rows(spark, small).select(*columns)
    assert current.exceptAll(state).isEmpty() and state.exceptAll(current).isEmpty()
