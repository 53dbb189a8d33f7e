"""All four fleets together: the for-hire fact, shares per borough, cabs under way.

Yellow and green trips are those hailed in the street; 'fhv' trips are
dispatched by ordinary bases, 'fhvhv' ones by high-volume services.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripworks.functions import month_start
from tripworks.plans.models import between_known_zones, dim_zones
from tripworks.session import read_table, table_database
from tripworks.sinks.tables import replace_table

#: Table, pickup time and dropoff time of each fleet.
FLEETS = {
    "yellow": ("yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "fhv": ("fhv_trips", "pickup_datetime", "dropoff_datetime"),
    "fhvhv": ("hvfhv_trips", "pickup_datetime", "dropoff_datetime"),
}

#: Longer trips are clock faults.
LONGEST_TRIP = "24 HOURS"


def for_hire_fact(fhv: DataFrame, hvfhv: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Both kinds of for-hire trips in one schema, limited to trips between known zones.

    These trips have no key, so exact repeats stay.  Values are kept as stored.
    """
    def aligned(trips: DataFrame, service: str, license_num, affiliated) -> DataFrame:
        shared = F.col("SR_Flag").cast("string")
        return trips.select(
            F.lit(service).alias("service_type"), license_num.cast("string").alias("license_num"), "dispatching_base_num",
            affiliated.cast("string").alias("affiliated_base_num"), "pickup_datetime", "dropoff_datetime",
            F.col("PULocationID").cast("bigint").alias("pickup_locationid"), F.col("DOLocationID").cast("bigint").alias("dropoff_locationid"),
            F.when(shared.isNotNull(), shared.isin("1", "Y")).alias("shared_ride"))

    none = F.lit(None)
    trips = aligned(fhv, "fhv", none, F.col("Affiliated_base_number")).union(aligned(hvfhv, "fhvhv", F.col("hvfhs_license_num"), none))
    return between_known_zones(trips, zones_dim).select(
        "service_type", "license_num", "dispatching_base_num", "affiliated_base_num", "pickup_datetime", "dropoff_datetime",
        "pickup_locationid", "pickup_borough", "pickup_zone", "dropoff_locationid", "dropoff_borough", "dropoff_zone", "shared_ride")


def all_trips(tables: dict[str, DataFrame]) -> DataFrame:
    """``service_type, pickup, dropoff, PULocationID`` of every trip, given the table of each fleet."""
    return reduce(DataFrame.union, (
        tables[service].select(F.lit(service).alias("service_type"), F.col(pickup).alias("pickup"), F.col(dropoff).alias("dropoff"),
                               F.col("PULocationID").cast("bigint").alias("PULocationID"))
        for service, (_, pickup, dropoff) in FLEETS.items()))


def fleet_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips of each fleet per pickup month and borough, and their share of all fleets' trips there.

    Trips without a known borough form a group of their own.  They are counted
    by zone before boroughs come in, so few rows are joined.
    """
    lookup = zones.select(F.col("LocationID").alias("PULocationID"), F.col("Borough").alias("borough"))
    counted = trips.groupBy(month_start(F.col("pickup")).alias("pickup_month"), "PULocationID", "service_type").count()
    whole = counted.join(lookup, "PULocationID", "left").groupBy("pickup_month", "borough", "service_type").agg(F.sum("count").alias("trips"))
    return whole.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy("pickup_month", "borough")))


def peak_under_way(trips: DataFrame) -> DataFrame:
    """The most trips of a fleet that are under way at one moment of each day, and the first such moment.

    A trip is under way from its pickup up to its dropoff, exclusive.  One that
    goes on past midnight also counts for the next day, from its first moment.
    Trips that end before they begin or last longer than ``LONGEST_TRIP`` are
    left out.  Starts and ends are summed per moment before the shuffle, so a
    day has at most as many rows as moments.
    """
    sound = trips.where((F.col("dropoff") > F.col("pickup")) & (F.col("dropoff") <= F.col("pickup") + F.expr(f"INTERVAL {LONGEST_TRIP}")))
    midnight = (F.to_date("pickup") + 1).cast("timestamp_ntz")
    at = lambda time, change, when=True: F.when(F.lit(when), F.struct(time.alias("at"), F.lit(change).alias("change")))
    over = F.col("dropoff") > midnight
    moves = F.array_compact(F.array(
        at(F.col("pickup"), 1), F.when(F.col("dropoff") < midnight, at(F.col("dropoff"), -1)),
        F.when(over, at(midnight, 1)), F.when(over, at(F.col("dropoff"), -1))))
    moments = (sound.select("service_type", F.explode(moves).alias("m")).groupBy("service_type", "m.at").agg(F.sum("m.change").alias("change"))
               .withColumn("day", F.to_date("at")))
    running = F.sum("change").over(Window.partitionBy("service_type", "day").orderBy("at"))
    since = F.expr("timestampdiff(MICROSECOND, day, at)")
    return (moments.withColumn("peak", running).groupBy("service_type", "day")
            .agg(F.max(F.struct("peak", (-since).alias("early"), "at")).alias("x"))
            .select("service_type", "day", "x.peak", F.col("x.at").alias("peak_at")))


# ------------------------------------------------------------------ jobs

def _all_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_trips({service: read_table(spark, data_dir, table) for service, (table, _, _) in FLEETS.items()})


def build_for_hire_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trip fact, stored as a table with the dimension it needs."""
    db = table_database(spark)
    dim = replace_table(dim_zones(read_table(spark, data_dir, "taxi_zones")), f"{db}.dim_zones")
    fact = for_hire_fact(read_table(spark, data_dir, "fhv_trips"), read_table(spark, data_dir, "hvfhv_trips"), dim)
    return replace_table(fact, f"{db}.fact_for_hire_trips")


def monthly_fleet_share_by_borough_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How trips divide among the four fleets, per pickup borough and month."""
    return fleet_share(_all_trips(spark, data_dir), read_table(spark, data_dir, "taxi_zones"))


def peak_trips_under_way_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cabs each fleet needs: its most trips under way at once, per day."""
    return peak_under_way(_all_trips(spark, data_dir))


# ------------------------------------------------- reference SQL (DuckDB)

BUILD_FOR_HIRE_FACT_SQL = """
WITH trips AS (
  SELECT 'fhv' AS service_type, CAST(NULL AS VARCHAR) AS license_num, dispatching_base_num,
    Affiliated_base_number AS affiliated_base_num, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, SR_Flag = 1 AS shared_ride
  FROM fhv_trips
  UNION ALL
  SELECT 'fhvhv', hvfhs_license_num, dispatching_base_num, NULL, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, SR_Flag = 'Y'
  FROM hvfhv_trips)
SELECT service_type, license_num, dispatching_base_num, affiliated_base_num, pickup_datetime, dropoff_datetime,
  PULocationID AS pickup_locationid, p.Borough AS pickup_borough, p.Zone AS pickup_zone,
  DOLocationID AS dropoff_locationid, d.Borough AS dropoff_borough, d.Zone AS dropoff_zone, shared_ride
FROM trips JOIN taxi_zones p ON PULocationID = p.LocationID JOIN taxi_zones d ON DOLocationID = d.LocationID
WHERE p.Borough != 'Unknown' AND d.Borough != 'Unknown'"""

_ALL_TRIPS = " UNION ALL ".join(
    f"SELECT '{service}' AS service_type, {pickup} AS pickup, {dropoff} AS dropoff, PULocationID FROM {table}"
    for service, (table, pickup, dropoff) in FLEETS.items())

MONTHLY_FLEET_SHARE_BY_BOROUGH_SQL = f"""
SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_month, borough) AS share
FROM (SELECT date_trunc('month', pickup) AS pickup_month, Borough AS borough, service_type, count(*) AS trips
      FROM ({_ALL_TRIPS}) LEFT JOIN taxi_zones ON PULocationID = LocationID GROUP BY ALL)"""

PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH trips AS (SELECT * FROM ({_ALL_TRIPS}) WHERE dropoff > pickup AND dropoff <= pickup + INTERVAL 24 HOURS),
parts AS (
  SELECT service_type, CAST(pickup AS DATE) AS day, pickup AS since, dropoff FROM trips
  UNION ALL
  SELECT service_type, CAST(dropoff AS DATE), date_trunc('day', dropoff), dropoff FROM trips
  WHERE CAST(dropoff AS DATE) > CAST(pickup AS DATE) AND dropoff > date_trunc('day', dropoff)),
counted AS (
  SELECT a.service_type, a.day, a.since,
    (SELECT count(*) FROM parts b WHERE b.service_type = a.service_type AND b.day = a.day AND b.since <= a.since AND b.dropoff > a.since) AS n
  FROM (SELECT DISTINCT service_type, day, since FROM parts) a)
SELECT service_type, day, max(n) AS peak, arg_min(since, (-n, since)) AS peak_at FROM counted GROUP BY ALL"""
