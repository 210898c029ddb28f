"""Jobs that read decoded messages more than once decode each message only once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wattline.plans import audit_jobs, common, log_jobs, model_jobs, state_jobs

JOBS = [
    model_jobs.demand_forecast_model,
    state_jobs.bucketed_state_table,
    state_jobs.bulk_index_requests,
    state_jobs.upsert_state_table,
    audit_jobs.revision_deltas,
    audit_jobs.order_by_time,
    log_jobs.reading_versions,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_each_message_is_decoded_once(spark, small, monkeypatch, job):
    messages = common.decoded_messages(spark, small).count()
    decode = common.decoded_messages
    decoded = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(offset):
        decoded.add(1)
        return offset

    monkeypatch.setattr(common, "decoded_messages", lambda *args: decode(*args).withColumn("offset", counted("offset")))
    job(spark, small).collect()
    assert decoded.value == messages
