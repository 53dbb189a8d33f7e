"""Trip-duration scoring.

* :func:`score_in_batches` applies any Python model with a pandas
  ``predict`` to Arrow batches via ``mapInPandas``: only the feature
  columns cross to Python, and memory per task is one batch;
* :func:`fit_duration_model` trains a Spark ML linear regression on
  earlier trips and scores later ones; with three features the fit is one
  pass of summary statistics (normal equations), and the fitted pipeline
  is saved for batch scoring.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.functions import ntz_literal
from tripworks.operators.stats import upper_medians
from tripworks.session import fresh_dir, read_table, ship_package

#: Model features: pickup and dropoff location and distance.
FEATURES = ["PULocationID", "DOLocationID", "trip_distance"]

#: Training and test windows of the duration model (start inclusive, end exclusive).
TRAIN_WINDOW = (dt.datetime(2019, 1, 1), dt.datetime(2021, 7, 1))
TEST_WINDOW = (dt.datetime(2021, 7, 1), dt.datetime(2022, 1, 1))

#: Trips eligible for the model: duration in (0, 180] minutes, distance in (0, 100].
MAX_MINUTES = 180
MAX_DISTANCE = 100


class DistanceModel:
    """Stand-in duration model: five minutes per mile."""

    minutes_per_mile = 5.0

    def predict(self, features: pd.DataFrame) -> pd.Series:
        return features["trip_distance"] * self.minutes_per_mile


def score_in_batches(df: DataFrame, model, keep: Sequence[str], features: Sequence[str] = FEATURES,
                     output: str = "predicted_duration") -> DataFrame:
    """Add ``output`` = model.predict(features) computed on pandas batches."""
    ship_package(df.sparkSession)
    cols = list(dict.fromkeys([*keep, *features]))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*cols).schema.fields)
    schema = f"{schema}, {output} double"

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch[output] = model.predict(batch[list(features)]).astype("float64")
            yield batch

    return df.select(*cols).mapInPandas(apply, schema).select(*keep, output)


def duration_minutes(pickup: str, dropoff: str) -> F.Column:
    """Minutes from pickup to dropoff (fractional)."""
    seconds = (F.col(dropoff).cast("timestamp_ntz") - F.col(pickup).cast("timestamp_ntz")).cast("interval second")
    return seconds.cast("decimal(18,6)").cast("double") / 60


def eligible_trips(trips: DataFrame, pickup: str = "tpep_pickup_datetime",
                   dropoff: str = "tpep_dropoff_datetime") -> DataFrame:
    """Trips with a plausible duration and distance, labelled in minutes."""
    labelled = trips.select(*[F.col(c).cast("double").alias(c) for c in FEATURES], pickup,
                            duration_minutes(pickup, dropoff).alias("label"))
    return labelled.where((F.col("label") > 0) & (F.col("label") <= MAX_MINUTES)
                          & (F.col("trip_distance") > 0) & (F.col("trip_distance") <= MAX_DISTANCE)
                          & F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())


def _window(df: DataFrame, column: str, window) -> DataFrame:
    return df.where((F.col(column) >= ntz_literal(window[0])) & (F.col(column) < ntz_literal(window[1])))


def fit_duration_model(trips: DataFrame, model_path: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training window and evaluate on the test window.

    Returns the fitted pipeline and a one-row frame: n_train, n_test,
    mae_baseline (predicting the upper median of training labels for every
    test trip) and mae_model.  The pipeline is saved to ``model_path``.
    """
    data = eligible_trips(trips)
    train = _window(data, "tpep_pickup_datetime", TRAIN_WINDOW)
    test = _window(data, "tpep_pickup_datetime", TEST_WINDOW)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label"),
    ])
    model = pipeline.fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    median = upper_medians(train, ["label"]).first().upper_median
    scored = model.transform(test)
    metrics = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(F.col("label") - F.lit(median))).alias("mae_baseline"),
        F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("mae_model"))
    n_train = train.agg(F.count(F.lit(1)).alias("n_train")).first()[0]
    m = metrics.first()
    row = (int(n_train), int(m.n_test), m.mae_baseline, m.mae_model)
    result = trips.sparkSession.createDataFrame(
        [row], "n_train bigint, n_test bigint, mae_baseline double, mae_model double")
    return model, result


# ------------------------------------------------------------------ jobs

def predict_trip_duration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips scored by the stand-in duration model."""
    green = read_table(spark, data_dir, "green_trips")
    return score_in_batches(green, DistanceModel(),
                            keep=["VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID",
                                  "trip_distance"])


def trip_duration_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and evaluate the duration model on yellow trips."""
    _, result = fit_duration_model(read_table(spark, data_dir, "yellow_trips"),
                                   fresh_dir(spark, "duration_model"))
    return result


# ------------------------------------------------- reference SQL (DuckDB)

PREDICT_TRIP_DURATION_SQL = """
SELECT VendorID, lpep_pickup_datetime, PULocationID, DOLocationID, trip_distance,
       trip_distance * 5 AS predicted_duration
FROM green_trips"""
