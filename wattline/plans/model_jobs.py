"""The demand model job: fit on readings before a split instant, score the readings after it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline import session
from wattline.operators import forecast
from wattline.plans import common

SPLIT = "2024-10-01T00:00:00Z"


def demand_forecast_model(spark: SparkSession, folder: str, split: str = SPLIT) -> DataFrame:
    """Predicted demand for every later reading, from a model fitted on earlier ones."""
    # Fitting and scoring both read the state, so it is decoded once and stored.
    readings = common.state_rows(spark, folder).select("perimetre", "event_time", "consommation", "prevision_j1", "prevision_j")
    state = common.written(readings, "demand-readings")
    at = F.to_timestamp(F.lit(split))
    model_path = os.path.join(session.new_work_dir(spark, "demand-model"), "model")
    forecast.fit(state, at, model_path)
    return forecast.score(state, at, model_path)
