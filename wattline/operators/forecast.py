"""A demand model learned from past readings, scored on later ones.

The model is a linear regression (Spark ML) of demand on the row's own
forecasts: the same-day forecast (the day-ahead one where it is missing) and
the day-ahead forecast, both known before the reading.  It is fitted only on
training rows, saved, and loaded again for scoring, so scoring never sees
the rows it is measured on.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["_same_day", "_day_ahead"]


def _features(rows: DataFrame) -> DataFrame:
    p1 = F.col("prevision_j1").cast("double")
    same = F.coalesce(F.col("prevision_j").cast("double"), p1)
    return rows.withColumn("_same_day", same).withColumn("_day_ahead", p1)


def fit(state: DataFrame, split: Column, model_path: str) -> None:
    """Fit on readings before ``split`` with demand and both features, and save the model."""
    train = _features(state.where((F.col("event_time") < split) & F.col("consommation").isNotNull()))
    train = train.where(F.col("_same_day").isNotNull() & F.col("_day_ahead").isNotNull())
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train)
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0).fit(
        assembled.withColumn("label", F.col("consommation").cast("double"))
    )
    model.write().overwrite().save(model_path)


def score(state: DataFrame, split: Column, model_path: str) -> DataFrame:
    """Predicted demand for every reading from ``split`` on with demand and a day-ahead forecast."""
    test = _features(
        state.where((F.col("event_time") >= split) & F.col("consommation").isNotNull() & F.col("prevision_j1").isNotNull())
    )
    model = LinearRegressionModel.load(model_path)
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(test))
    return scored.select("perimetre", "event_time", F.col("prediction").alias("predicted"))
