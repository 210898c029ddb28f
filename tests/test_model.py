"""The demand model beats the day-ahead forecast on held-out later readings."""

from __future__ import annotations

from pyspark.sql import functions as F

from wattline.plans import common, model_jobs


def test_model_beats_day_ahead_on_held_out_rows(spark, medium):
    predicted = model_jobs.demand_forecast_model(spark, medium)
    state = common.state_rows(spark, medium)
    test_rows = state.where(
        (F.col("event_time") >= F.to_timestamp(F.lit(model_jobs.SPLIT)))
        & F.col("consommation").isNotNull()
        & F.col("prevision_j1").isNotNull()
    )
    assert predicted.count() == test_rows.count() == predicted.select("perimetre", "event_time").distinct().count()
    joined = predicted.join(test_rows, ["perimetre", "event_time"])
    errors = joined.agg(
        F.sum(F.abs(F.col("consommation") - F.col("predicted"))).alias("model"),
        F.sum(F.abs(F.col("consommation") - F.col("prevision_j1"))).alias("day_ahead"),
    ).first()
    assert errors["model"] <= errors["day_ahead"]
