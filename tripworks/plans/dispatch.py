"""For-hire and high-volume for-hire trips: typing, base codes, counts.

* :func:`trips_for_license` reduces one licence's trips to times and places;
* :func:`base_codes` counts trips per dispatching base and codes its id;
* :func:`enrich_dispatch` adds pickup / dropoff dates and the base code;
* :func:`fhv_summary` and :func:`approx_distinct_bases` count trips and bases;
* :func:`trips_from_bases_in_range` counts trips of listed bases by dropoff date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.functions import base_id, month_start
from tripworks.operators.filters import date_range
from tripworks.operators.stats import approx_distinct
from tripworks.schemas import HVFHV_DDL, columns
from tripworks.session import fresh_dir, read_table

#: Default licence for the per-licence trip listing.
DEFAULT_LICENSE = "HV0003"

#: Default bases and dropoff dates for the base-range count.
DEFAULT_BASES = ("B00987", "B02279", "B02060")
DEFAULT_BASE_RANGE = (dt.date(2019, 1, 1), dt.date(2019, 3, 31))

#: Number of files the typed high-volume trips are spread over.
DISPATCH_FILES = 24


def trips_for_license(trips: DataFrame, license_num: str = DEFAULT_LICENSE) -> DataFrame:
    """Trips of one licence (exact text match), times and locations only."""
    return (trips.where(F.col("hvfhs_license_num") == license_num)
                 .select("pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"))


def base_codes(trips: DataFrame) -> DataFrame:
    """Coded id and trip count per distinct non-NULL dispatching base.

    Counting first and coding afterwards evaluates the code once per base;
    partial aggregation keeps a dominant base from loading one task.
    """
    return (trips.where(F.col("dispatching_base_num").isNotNull())
                 .groupBy("dispatching_base_num").agg(F.count(F.lit(1)).alias("trips"))
                 .select("dispatching_base_num", base_id(F.col("dispatching_base_num")).alias("base_id"),
                         "trips"))


def enrich_dispatch(trips: DataFrame) -> DataFrame:
    """Base code, pickup and dropoff dates and locations for every trip."""
    return trips.select(
        base_id(F.col("dispatching_base_num")).alias("base_id"),
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.to_date("dropoff_datetime").alias("dropoff_date"),
        "PULocationID", "DOLocationID")


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast columns to a declared layout (by name)."""
    return df.select(*[F.col(name).cast(type_).alias(name) for name, type_ in columns(ddl)])


def store_spread(df: DataFrame, path: str, files: int = DISPATCH_FILES) -> DataFrame:
    """Store ``df`` as Parquet spread evenly over ``files`` files; read back."""
    df.repartition(files).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def fhv_summary(trips: DataFrame) -> DataFrame:
    """All rows and the exact number of distinct non-NULL bases."""
    return trips.agg(F.count(F.lit(1)).alias("trip_count"),
                     F.count_distinct("dispatching_base_num").alias("distinct_bases"))


def approx_distinct_bases(trips: DataFrame) -> DataFrame:
    """Estimated distinct dispatching bases (exact when few)."""
    return approx_distinct(trips, "dispatching_base_num").withColumnRenamed(
        "approx_distinct", "approx_distinct_bases").select(
        F.col("approx_distinct_bases").cast("bigint"))


def trips_from_bases_in_range(trips: DataFrame, bases: Sequence[str] = DEFAULT_BASES,
                              start: dt.date = DEFAULT_BASE_RANGE[0],
                              end: dt.date = DEFAULT_BASE_RANGE[1]) -> DataFrame:
    """Trips of the listed bases (exact text) with a dropoff date in [start, end]."""
    return (date_range(trips, "dropoff_datetime", start, end)
            .where(F.col("dispatching_base_num").isin(list(bases)))
            .agg(F.count(F.lit(1)).alias("trips")))


def monthly_trips_by_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """For-hire trips per pickup zone name and calendar month.

    Trips without a pickup zone, or with an id missing from the lookup,
    form their own group under a NULL zone.  Partial aggregation absorbs the large NULL group.
    """
    lookup = zones.select(F.col("LocationID").alias("PULocationID"),
                                             F.col("Zone").alias("pickup_zone"))
    return (trips.join(lookup, "PULocationID", "left")
                 .groupBy("pickup_zone", month_start(F.col("pickup_datetime")).alias("trip_month"))
                 .agg(F.count(F.lit(1)).alias("trips")))


def normalized_base(base: F.Column) -> F.Column:
    """A base number trimmed of spaces and upper-cased, for comparisons."""
    return F.upper(F.trim(base))


def affiliation_mismatches(trips: DataFrame) -> DataFrame:
    """Per dispatching base: trips, trips without an affiliated base, and
    trips whose affiliated base differs after trimming and upper-casing.

    One grouped pass with partial aggregation; a dominant base is reduced
    before the shuffle.
    """
    affiliated = F.col("Affiliated_base_number")
    differs = affiliated.isNotNull() & (normalized_base(affiliated) != normalized_base(F.col("dispatching_base_num")))
    return (trips.where(F.col("dispatching_base_num").isNotNull())
                 .groupBy("dispatching_base_num")
                 .agg(F.count(F.lit(1)).alias("trips"),
                      F.count_if(affiliated.isNull()).alias("missing_affiliation"),
                      F.count_if(differs).alias("mismatched_affiliation")))


# ------------------------------------------------------------------ jobs

def fhv_base_affiliation_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dispatching base, trips with a missing or different affiliated base."""
    return affiliation_mismatches(read_table(spark, data_dir, "fhv_trips"))


def fhv_monthly_trips_by_pickup_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips per pickup zone name and month."""
    return monthly_trips_by_pickup_zone(read_table(spark, data_dir, "fhv_trips"),
                                        read_table(spark, data_dir, "taxi_zones"))


def hvfhv_trips_for_license_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of licence HV0003."""
    return trips_for_license(read_table(spark, data_dir, "hvfhv_trips"))


def dispatch_base_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded id and trip count of every dispatching base."""
    return base_codes(read_table(spark, data_dir, "hvfhv_trips"))


def enrich_dispatch_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and store high-volume trips over 24 files, then enrich them."""
    typed = conform(read_table(spark, data_dir, "hvfhv_trips"), HVFHV_DDL)
    stored = store_spread(typed, fresh_dir(spark, "hvfhv_typed"))
    return enrich_dispatch(stored)


def fhv_trip_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and exact distinct bases of for-hire trips."""
    return fhv_summary(read_table(spark, data_dir, "fhv_trips"))


def approx_distinct_fhv_bases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct bases of for-hire trips."""
    return approx_distinct_bases(read_table(spark, data_dir, "fhv_trips"))


def fhv_trips_by_bases_in_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of three bases with dropoffs in the first quarter of 2019."""
    return trips_from_bases_in_range(read_table(spark, data_dir, "fhv_trips"))


# ------------------------------------------------- reference SQL (DuckDB)

HVFHV_TRIPS_FOR_LICENSE_SQL = """
SELECT pickup_datetime, dropoff_datetime, PULocationID, DOLocationID
FROM hvfhv_trips WHERE hvfhs_license_num = 'HV0003'"""

_BASE_ID = """CASE WHEN regexp_full_match(trim(substr({b}, 2)), '[0-9]+')
       AND TRY_CAST(trim(substr({b}, 2)) AS BIGINT) IS NOT NULL THEN
  (CASE WHEN TRY_CAST(trim(substr({b}, 2)) AS BIGINT) % 7 = 0 THEN 's/'
        WHEN TRY_CAST(trim(substr({b}, 2)) AS BIGINT) % 3 = 0 THEN 'a/' ELSE 'e/' END)
  || lpad(lower(to_hex(TRY_CAST(trim(substr({b}, 2)) AS BIGINT))),
          CAST(greatest(3, length(to_hex(TRY_CAST(trim(substr({b}, 2)) AS BIGINT)))) AS INTEGER), '0')
END"""

DISPATCH_BASE_CODES_SQL = f"""
SELECT dispatching_base_num, {_BASE_ID.format(b="dispatching_base_num")} AS base_id, count(*) AS trips
FROM hvfhv_trips WHERE dispatching_base_num IS NOT NULL GROUP BY dispatching_base_num"""

ENRICH_DISPATCH_TRIPS_SQL = f"""
SELECT {_BASE_ID.format(b="dispatching_base_num")} AS base_id,
  CAST(pickup_datetime AS DATE) AS pickup_date, CAST(dropoff_datetime AS DATE) AS dropoff_date,
  PULocationID, DOLocationID
FROM hvfhv_trips"""

FHV_TRIP_SUMMARY_SQL = """
SELECT count(*) AS trip_count, count(DISTINCT dispatching_base_num) AS distinct_bases FROM fhv_trips"""

FHV_TRIPS_BY_BASES_IN_RANGE_SQL = """
SELECT count(*) AS trips FROM fhv_trips
WHERE CAST(dropoff_datetime AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2019-03-31'
  AND dispatching_base_num IN ('B00987', 'B02279', 'B02060')"""

FHV_MONTHLY_TRIPS_BY_PICKUP_ZONE_SQL = """
SELECT z.Zone AS pickup_zone, date_trunc('month', f.pickup_datetime) AS trip_month, count(*) AS trips
FROM fhv_trips f LEFT JOIN taxi_zones z ON f.PULocationID = z.LocationID
GROUP BY 1, 2"""

FHV_BASE_AFFILIATION_MISMATCH_SQL = """
SELECT dispatching_base_num, count(*) AS trips,
  count(*) FILTER (WHERE Affiliated_base_number IS NULL) AS missing_affiliation,
  count(*) FILTER (WHERE Affiliated_base_number IS NOT NULL
    AND upper(trim(Affiliated_base_number)) <> upper(trim(dispatching_base_num))) AS mismatched_affiliation
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL GROUP BY 1"""
