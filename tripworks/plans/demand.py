"""Demand for yellow cabs: a forecast per zone and day, and live busy spells."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripworks.operators.filters import date_range
from tripworks.schemas import YELLOW_DDL
from tripworks.session import fresh_dir, read_table
from tripworks.streaming.spells import keep_longest_spells, longest_spells_table

#: Days to forecast, how far ahead, and how many weeks of trips a forecast looks at.
FORECAST_DAYS = (dt.date(2021, 10, 1), dt.date(2021, 12, 31))
AHEAD = 7
WEEKS = 12


def daily_pickups(yellow: DataFrame, zones: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``zone, day, trips`` for every zone and day in [start, end], days without trips included."""
    days = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    counted = (date_range(yellow, "tpep_pickup_datetime", start, end)
               .groupBy(F.col("PULocationID").cast("bigint").alias("zone"), F.to_date("tpep_pickup_datetime").alias("day"))
               .agg(F.count(F.lit(1)).alias("trips")))
    return zones.select(F.col("LocationID").alias("zone"), days).join(counted, ["zone", "day"], "left").fillna(0, ["trips"])


def forecast_demand(yellow: DataFrame, zones: DataFrame, start: dt.date = FORECAST_DAYS[0], end: dt.date = FORECAST_DAYS[1]) -> DataFrame:
    """Pickups per zone and day, those a week before, and a forecast made a week ahead.

    A zone's forecast is its daily mean over ``WEEKS`` weeks, times how the
    day of the week compares with other days in the whole city over the same
    weeks.  It only looks at trips picked up ``AHEAD`` or more days earlier.
    """
    first = start - dt.timedelta(days=AHEAD + 7 * WEEKS)
    daily = daily_pickups(yellow, zones, first, end)
    by_day = Window.orderBy("day")  # one row a day
    recent = (-(AHEAD + 7 * WEEKS - 1), -AHEAD)
    city = daily.groupBy("day").agg(F.sum("trips").alias("n"))
    same_day = F.avg("n").over(Window.partitionBy(F.dayofweek("day")).orderBy("day").rowsBetween(-WEEKS, -1))
    any_day = F.avg("n").over(by_day.rowsBetween(*recent))
    weekday = city.select("day", F.coalesce(F.try_divide(same_day, any_day), F.lit(1.0)).alias("factor"))
    own = Window.partitionBy("zone").orderBy("day")
    found = daily.withColumns({"trips_week_before": F.lag("trips", 7).over(own), "mean": F.avg("trips").over(own.rowsBetween(*recent))})
    return (found.where(F.col("day") >= F.lit(start)).join(weekday, "day")
            .select("zone", "day", "trips", "trips_week_before", (F.col("mean") * F.col("factor")).alias("forecast")))


# ------------------------------------------------------------------ jobs

def forecast_zone_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily yellow pickups of each zone, forecast a week ahead."""
    return forecast_demand(read_table(spark, data_dir, "yellow_trips"), read_table(spark, data_dir, "taxi_zones"))


def longest_busy_spells_job(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Each pickup location's longest unbroken spell of yellow pickups, from a stream of trips.

    ``state`` is the folder of the table and the stream's progress: a second
    start with the same folder goes on where the first one stopped.
    """
    out = state or fresh_dir(spark, "busy_spells")
    table = longest_spells_table(f"{out}/table").create(spark)
    trips = spark.readStream.schema(YELLOW_DDL).option("pathGlobFilter", "yellow_trips.parquet").parquet(data_dir)
    keep_longest_spells(trips, table, f"{out}/_checkpoint").awaitTermination()
    return table.read(spark).drop("batch")


# ------------------------------------------------- reference SQL (DuckDB)

LONGEST_BUSY_SPELLS_SQL = """
WITH marked AS (
  SELECT PULocationID AS zone, tpep_pickup_datetime AS t,
    CASE WHEN t <= lag(t) OVER (PARTITION BY zone ORDER BY t) + INTERVAL 30 MINUTES THEN 0 ELSE 1 END AS begins
  FROM yellow_trips),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY zone ORDER BY t, begins DESC ROWS UNBOUNDED PRECEDING) AS spell FROM marked),
spells AS (SELECT zone, min(t) AS spell_start, max(t) AS spell_end, count(*) AS trips FROM numbered GROUP BY zone, spell)
SELECT * FROM spells QUALIFY row_number() OVER (PARTITION BY zone ORDER BY trips DESC, spell_start) = 1"""
