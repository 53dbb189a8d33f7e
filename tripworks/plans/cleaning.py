"""Cleaning jobs: drop empty rides, fill gaps with medians, profile columns.

* :func:`clean_yellow_export` keeps rides with passengers, checks the
  result, stores it by pickup date, normalises names and publishes a table;
* :func:`impute_export` fills six passenger-list columns with their upper
  medians and writes CSV;
* profiling and median helpers report per-column statistics.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripworks.operators.columns import normalize_names
from tripworks.operators.quality import DataQualityError
from tripworks.operators.stats import approx_medians, column_profile, fill_with_upper_median, upper_medians
from tripworks.schemas import YELLOW_DDL, columns as ddl_columns
from tripworks.session import fresh_dir, read_table, table_database
from tripworks.sinks.files import write_csv, write_partitioned_by_date, write_run_dated
from tripworks.sinks.tables import replace_table

log = logging.getLogger(__name__)

#: The six numeric passenger-list columns that are imputed.
PASSENGER_COLUMNS = ["Age", "Fare", "Parch", "Pclass", "SibSp", "Survived"]

#: Yellow columns whose approximate medians are reported.
TRIP_MEDIAN_COLUMNS = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount"]

#: Default run date of the run-dated export.
DEFAULT_RUN_DATE = dt.date(2024, 1, 1)


def zero_passenger_trips(trips: DataFrame) -> DataFrame:
    """Rows whose passenger_count is exactly 0 (NULL and negatives excluded)."""
    return trips.agg(F.count_if(F.col("passenger_count") == 0).alias("zero_passenger_trips"))


def drop_empty_rides(trips: DataFrame) -> tuple[DataFrame, Observation]:
    """Rides with passengers, plus an observation counting what was dropped.

    The observation is filled by whatever action first runs the plan, so
    reporting the removed rows costs no extra scan.
    """
    seen = Observation("empty_rides")
    observed = trips.observe(seen, F.count_if(F.col("passenger_count") == 0).alias("zero_passengers"),
                             F.count(F.lit(1)).alias("rows_in"))
    return observed.where(F.col("passenger_count") > 0), seen


def clean_yellow_export(trips: DataFrame, stage_path: str, table: str) -> DataFrame:
    """Drop empty rides, check, store by pickup date, normalise names, publish.

    Raises DataQualityError if a stored row has zero passengers, and
    ValueError if two column names normalise to the same name.
    """
    kept, seen = drop_empty_rides(trips)
    written = Observation("kept_rides")
    dated = (kept.withColumn("tpep_pickup_date", F.to_date("tpep_pickup_datetime"))
                 .observe(written, F.count_if(~(F.col("passenger_count") > 0)).alias("bad"),
                          F.count(F.lit(1)).alias("rows_out")))
    write_partitioned_by_date(dated, stage_path, "tpep_pickup_date")
    dropped, stored_rows = seen.get, written.get
    log.info("removed %s zero-passenger rows of %s; stored %s",
             dropped.get("zero_passengers"), dropped.get("rows_in"), stored_rows.get("rows_out"))
    if stored_rows.get("bad"):
        raise DataQualityError(f"{stored_rows['bad']} stored rows have no passengers")
    stored = dated.sparkSession.read.parquet(stage_path)
    published = normalize_names(stored.select(*dated.columns))
    return replace_table(published, table)


def impute_export(passengers: DataFrame, path: str) -> DataFrame:
    """Six numeric columns with gaps filled by upper medians, written as CSV."""
    filled = fill_with_upper_median(passengers.select(*PASSENGER_COLUMNS), PASSENGER_COLUMNS)
    write_csv(filled, path)
    return filled.sparkSession.read.schema(filled.schema).option("header", True).csv(path)


# ------------------------------------------------------------------ jobs

def count_zero_passenger_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow rides recorded with zero passengers."""
    return zero_passenger_trips(read_table(spark, data_dir, "yellow_trips"))


def clean_yellow_trips_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned yellow rides, stored by pickup date and published as a table."""
    db = table_database(spark)
    return clean_yellow_export(read_table(spark, data_dir, "yellow_trips"),
                               fresh_dir(spark, "yellow_clean"), f"{db}.yellow_trips_clean")


def impute_passengers_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger columns with gaps filled, exported as CSV and read back."""
    return impute_export(read_table(spark, data_dir, "passengers"), fresh_dir(spark, "passengers_clean"))


def upper_median_passenger_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact upper median and non-missing count of six passenger columns."""
    return upper_medians(read_table(spark, data_dir, "passengers"), PASSENGER_COLUMNS)


def approx_median_trip_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of the main numeric yellow columns."""
    return approx_medians(read_table(spark, data_dir, "yellow_trips"), TRIP_MEDIAN_COLUMNS)


def profile_trip_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, type, position and counts of every yellow column."""
    return column_profile(read_table(spark, data_dir, "yellow_trips"))


def export_trips_by_run_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole yellow table exported under the run date's folder."""
    return write_run_dated(read_table(spark, data_dir, "yellow_trips"),
                           fresh_dir(spark, "yellow_export"), DEFAULT_RUN_DATE)


# ------------------------------------------------- reference SQL (DuckDB)

COUNT_ZERO_PASSENGER_TRIPS_SQL = """
SELECT count(*) FILTER (WHERE passenger_count = 0) AS zero_passenger_trips FROM yellow_trips"""

CLEAN_YELLOW_TRIPS_EXPORT_SQL = """
SELECT {cols}, CAST(tpep_pickup_datetime AS DATE) AS tpep_pickup_date
FROM yellow_trips WHERE passenger_count > 0""".format(
    cols=", ".join(f"{name} AS {name.lower()}" for name, _ in ddl_columns(YELLOW_DDL)))

PROFILE_TRIP_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {i + 1} AS position, "
    f"'{type_}' AS data_type, count(*) AS row_count, count({name}) AS non_null_count FROM yellow_trips"
    for i, (name, type_) in enumerate(ddl_columns(YELLOW_DDL)))

EXPORT_TRIPS_BY_RUN_DATE_SQL = "SELECT *, DATE '2024-01-01' AS run_date FROM yellow_trips"

UPPER_MEDIAN_PASSENGER_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(v) AS non_missing,
  CAST((list_sort(list(v)))[count(v) // 2 + 1] AS DOUBLE) AS upper_median
FROM (SELECT CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS v
      FROM passengers) WHERE v IS NOT NULL"""
    for c in PASSENGER_COLUMNS)

IMPUTE_PASSENGERS_EXPORT_SQL = "WITH m AS (SELECT * FROM ({u})) SELECT {cols} FROM passengers".format(
    u=UPPER_MEDIAN_PASSENGER_COLUMNS_SQL,
    cols=", ".join(
        f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) "
        f"THEN CAST((SELECT upper_median FROM m WHERE column_name = '{c}') AS {t}) ELSE {c} END AS {c}"
        for c, t in [("Age", "DOUBLE"), ("Fare", "DOUBLE"), ("Parch", "BIGINT"), ("Pclass", "BIGINT"),
                     ("SibSp", "BIGINT"), ("Survived", "BIGINT")]))
