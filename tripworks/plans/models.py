"""Star-schema models: staged trips, zone dimension, trip fact, monthly mart.

The chain is one lazy plan per model; jobs store the dimension, the fact
and the mart as tables, which also cuts lineage between steps.

* staging drops unknown vendors, keeps one row per (vendor, pickup time),
  adds a trip key and casts to the canonical 21-column schema;
* the dimension relabels the service zone;
* the fact stacks both fleets and keeps trips whose pickup and dropoff
  zones are both known, attaching their names;
* the mart sums revenue per pickup zone name, month and service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.functions import month_start, payment_type_description, trip_key
from tripworks.operators.dedup import first_per_key
from tripworks.operators.quality import (
    Check,
    DataQualityError,
    duplicate_values,
    null_rows,
    orphan_references,
    run_checks,
    values_not_accepted,
)
from tripworks.operators.stats import group_order_statistics
from tripworks.schemas import MONEY, column_names, STAGED_DDL
from tripworks.session import read_table, table_database
from tripworks.sinks.tables import new_version, publish_version, replace_table

STAGED_COLUMNS = column_names(STAGED_DDL)

#: Money and distance columns cast to decimal(38,9) by staging.
MONEY_COLUMNS = [
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "ehail_fee", "improvement_surcharge", "total_amount",
]

#: Payment type codes the accepted-values check allows.
ACCEPTED_PAYMENT_TYPES = [1, 2, 3, 4, 5]

#: Pickup / dropoff time columns of each fleet.
FLEET_TIMES = {
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
}


def stage_trips(raw: DataFrame, fleet: str) -> DataFrame:
    """Stage raw green or yellow trips into the 21-column model.

    Among rows sharing (VendorID, pickup time) the survivor is the first
    when every other column, in declared order, sorts ascending with NULLs
    last.  Yellow rows get trip_type 1 and an e-hail fee of 0.
    """
    pickup, dropoff = FLEET_TIMES[fleet]
    kept = first_per_key(raw.where(F.col("VendorID").isNotNull()), ["VendorID", pickup])
    has = set(raw.columns)

    def money(name: str) -> F.Column:
        if name in has:
            return F.col(name).cast(MONEY)
        return F.lit(0).cast(MONEY)

    payment = F.coalesce(F.col("payment_type").try_cast("bigint"), F.lit(0).cast("bigint"))
    trip_type = (F.col("trip_type").try_cast("bigint") if "trip_type" in has
                 else F.lit(1).cast("bigint"))
    columns = {
        "tripid": trip_key(F.col("VendorID"), F.col(pickup)),
        "vendorid": F.col("VendorID").try_cast("bigint"),
        "ratecodeid": F.col("RatecodeID").try_cast("bigint"),
        "pickup_locationid": F.col("PULocationID").try_cast("bigint"),
        "dropoff_locationid": F.col("DOLocationID").try_cast("bigint"),
        "pickup_datetime": F.col(pickup).cast("timestamp_ntz"),
        "dropoff_datetime": F.col(dropoff).cast("timestamp_ntz"),
        "store_and_fwd_flag": F.col("store_and_fwd_flag").cast("string"),
        "passenger_count": F.col("passenger_count").try_cast("bigint"),
        "trip_distance": money("trip_distance"),
        "trip_type": trip_type,
        **{name: money(name) for name in MONEY_COLUMNS if name != "trip_distance"},
        "payment_type": payment,
        "payment_type_description": payment_type_description(payment),
    }
    return kept.select(*[columns[name].alias(name) for name in STAGED_COLUMNS])


def cap_staged(staged: DataFrame, rows: int = 100) -> DataFrame:
    """Development cap: the ``rows`` staged trips with the smallest keys."""
    return staged.orderBy("tripid").limit(rows)


def dim_zones(zones: DataFrame) -> DataFrame:
    """Four-column zone dimension; 'Boro' in the service zone becomes 'Green'."""
    return zones.select(
        F.col("LocationID").cast("bigint").alias("locationid"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


def between_known_zones(trips: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Trips whose pickup and dropoff zones are both known, with borough and name of each.

    A zone is usable when its borough is not 'Unknown' (NULL boroughs drop
    out too).  The dimension is a lookup of a few hundred rows, which Spark
    broadcasts, so the trips are not shuffled here.
    """
    usable = zones_dim.where(F.col("borough") != "Unknown")
    for end in ("pickup", "dropoff"):
        trips = trips.join(usable.select(F.col("locationid").alias(f"{end}_locationid"), F.col("borough").alias(f"{end}_borough"),
                                         F.col("zone").alias(f"{end}_zone")), f"{end}_locationid")
    return trips


def fact_trips(staged_green: DataFrame, staged_yellow: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Both fleets stacked and tagged, limited to trips between known zones."""
    trips = (staged_green.withColumn("service_type", F.lit("Green"))
             .unionByName(staged_yellow.withColumn("service_type", F.lit("Yellow"))))
    return between_known_zones(trips, zones_dim).select(
        "tripid", "vendorid", "service_type", "ratecodeid",
        "pickup_locationid", "pickup_borough", "pickup_zone",
        "dropoff_locationid", "dropoff_borough", "dropoff_zone",
        "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
        "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
        "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
        "payment_type", "payment_type_description",
    )


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per pickup zone name, calendar month and service.

    Decimal sums are exact; the trip-distance mean is decimal(38,13).  The
    grouping has a few thousand keys, so partial aggregation before the
    shuffle leaves little to move even when one zone dominates.
    """
    sums = [
        F.sum(src).alias(f"revenue_monthly_{dst}")
        for src, dst in [
            ("fare_amount", "fare"), ("extra", "extra"), ("mta_tax", "mta_tax"),
            ("tip_amount", "tip_amount"), ("tolls_amount", "tolls_amount"),
            ("ehail_fee", "ehail_fee"), ("improvement_surcharge", "improvement_surcharge"),
            ("total_amount", "total_amount"),
        ]
    ]
    return (fact.groupBy(F.col("pickup_zone").alias("revenue_zone"),
                         month_start(F.col("pickup_datetime")).alias("revenue_month"),
                         "service_type")
                .agg(*sums,
                     F.count(F.lit(1)).alias("total_monthly_trips"),
                     F.avg("passenger_count").alias("avg_monthly_passenger_count"),
                     F.avg("trip_distance").alias("avg_monthly_trip_distance")))


def payment_mix_by_zone(staged: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Trips and exact total amount per pickup zone name and payment label.

    Pickup ids missing from the dimension keep a NULL zone.
    """
    lookup = zones_dim.select(F.col("locationid").alias("pickup_locationid"),
                                                 F.col("zone").alias("pickup_zone"))
    return (staged.join(lookup, "pickup_locationid", "left")
                  .groupBy("pickup_zone", "payment_type_description")
                  .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount")))


def zone_pair_trips(fact: DataFrame) -> DataFrame:
    """Trips per pickup zone, dropoff zone and month: the demand for each route.

    Zones are told apart by name, so ids that share a name are one zone.
    """
    return (fact.groupBy("pickup_zone", "dropoff_zone", month_start(F.col("pickup_datetime")).alias("pickup_month"))
                .agg(F.count(F.lit(1)).alias("trips")))


def zone_pair_times(fact: DataFrame) -> DataFrame:
    """Trips, median and 90th-percentile minutes from each zone to each other one.

    Only trips that end after they begin count.  Both times are those of real
    trips, the elements at positions floor(n/2) and floor(9n/10).
    """
    micros = F.expr("timestampdiff(MICROSECOND, pickup_datetime, dropoff_datetime)")
    found = group_order_statistics(fact.withColumn("micros", micros).where("micros > 0"), ["pickup_zone", "dropoff_zone"], "micros",
                                   {"median": (1, 2), "p90": (9, 10)})
    return found.select("pickup_zone", "dropoff_zone", F.col("n").alias("trips"),
                        (F.col("median") / 60e6).alias("median_minutes"), (F.col("p90") / 60e6).alias("p90_minutes"))


def null_total_groups(mart: DataFrame) -> DataFrame:
    """Error check: mart groups whose monthly total amount is NULL."""
    return null_rows(mart, "revenue_monthly_total_amount").select(
        "revenue_zone", "revenue_month", "service_type")


# ---------------------------------------------------------------- checks

def tripid_duplicates(staged: DataFrame) -> DataFrame:
    """Warn check: trip keys that occur more than once."""
    return duplicate_values(staged, "tripid", "occurrences")


def payment_type_not_accepted(staged: DataFrame) -> DataFrame:
    """Warn check: staged trips whose payment type is outside 1-5."""
    return values_not_accepted(staged, "payment_type", ACCEPTED_PAYMENT_TYPES).select(
        "tripid", "payment_type")


def zone_orphans(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Warn check: pickup / dropoff ids with no row in the raw zone lookup."""
    return orphan_references(staged, "tripid", ["pickup_locationid", "dropoff_locationid"],
                             zones, "LocationID")


# ------------------------------------------------------------------ jobs

def _raw(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "green_trips"), read_table(spark, data_dir, "yellow_trips"),
            read_table(spark, data_dir, "taxi_zones"))


def stage_green_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged green trips."""
    return stage_trips(read_table(spark, data_dir, "green_trips"), "green")


def stage_yellow_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged yellow trips."""
    return stage_trips(read_table(spark, data_dir, "yellow_trips"), "yellow")


def stage_trips_test_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging with the development cap on: 100 rows per fleet."""
    green, yellow, _ = _raw(spark, data_dir)
    return (cap_staged(stage_trips(green, "green")).withColumn("service_type", F.lit("Green"))
            .unionByName(cap_staged(stage_trips(yellow, "yellow"))
                         .withColumn("service_type", F.lit("Yellow"))))


def build_dim_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone dimension, stored as a table."""
    db = table_database(spark)
    return replace_table(dim_zones(read_table(spark, data_dir, "taxi_zones")), f"{db}.dim_zones")


def build_fact_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip fact, stored as a table (with the dimension it needs)."""
    green, yellow, zones = _raw(spark, data_dir)
    db = table_database(spark)
    dim = replace_table(dim_zones(zones), f"{db}.dim_zones")
    fact = fact_trips(stage_trips(green, "green"), stage_trips(yellow, "yellow"), dim)
    return replace_table(fact, f"{db}.fact_trips")


def monthly_zone_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: raw trips and zones to the monthly zone revenue mart.

    Stores the dimension, the fact and the mart as tables.  The mart is built
    beside the published one and replaces it only if no monthly total is NULL.
    """
    fact = build_fact_trips_job(spark, data_dir)
    db = table_database(spark)
    version = new_version(monthly_zone_revenue(fact), f"{db}.dm_monthly_zone_revenue")
    if null_total_groups(spark.table(version)).limit(1).count() > 0:
        raise DataQualityError("monthly revenue mart has NULL totals")
    return publish_version(spark, f"{db}.dm_monthly_zone_revenue", version)


def zone_pair_trip_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of both fleets per route (pickup and dropoff zone) and month."""
    green, yellow, zones = _raw(spark, data_dir)
    return zone_pair_trips(fact_trips(stage_trips(green, "green"), stage_trips(yellow, "yellow"), dim_zones(zones)))


def zone_pair_travel_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and slow travel times of both fleets between every two zones."""
    green, yellow, zones = _raw(spark, data_dir)
    return zone_pair_times(fact_trips(stage_trips(green, "green"), stage_trips(yellow, "yellow"), dim_zones(zones)))


def yellow_payment_mix_by_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged yellow trips and revenue per pickup zone and payment label."""
    _, yellow, zones = _raw(spark, data_dir)
    return payment_mix_by_zone(stage_trips(yellow, "yellow"), dim_zones(zones))


def _staged_green_table(spark: SparkSession, data_dir: str) -> DataFrame:
    db = table_database(spark)
    return replace_table(stage_green_trips_job(spark, data_dir), f"{db}.stg_green_tripdata")


def check_tripid_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn check: duplicate trip keys of staged green trips."""
    return tripid_duplicates(stage_green_trips_job(spark, data_dir))


def check_payment_type_accepted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn check: staged green trips with a payment type outside 1-5."""
    return payment_type_not_accepted(stage_green_trips_job(spark, data_dir))


def check_zone_relationships_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn check: staged green location ids missing from the zone lookup."""
    return zone_orphans(stage_green_trips_job(spark, data_dir), read_table(spark, data_dir, "taxi_zones"))


def check_mart_total_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error check: mart groups with a NULL monthly total; raises if any."""
    green, yellow, zones = _raw(spark, data_dir)
    mart = monthly_zone_revenue(fact_trips(stage_trips(green, "green"),
                                           stage_trips(yellow, "yellow"), dim_zones(zones)))
    failures = null_total_groups(mart)
    if failures.limit(1).count() > 0:
        raise DataQualityError("monthly revenue mart has NULL totals")
    return failures


def data_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every model check; one status line each, failing only on errors.

    A failing error check leaves the published mart as it was.
    """
    staged = _staged_green_table(spark, data_dir)
    zones = read_table(spark, data_dir, "taxi_zones")
    orphans = zone_orphans(staged, zones)
    db = table_database(spark)
    yellow = read_table(spark, data_dir, "yellow_trips")
    dim = replace_table(dim_zones(zones), f"{db}.dim_zones")
    fact = replace_table(fact_trips(staged, stage_trips(yellow, "yellow"), dim), f"{db}.fact_trips")
    version = new_version(monthly_zone_revenue(fact), f"{db}.dm_monthly_zone_revenue")
    checks = [
        Check("unique_tripid", "stage_green_trips", "warn", tripid_duplicates(staged)),
        Check("not_null_tripid", "stage_green_trips", "warn", null_rows(staged, "tripid")),
        Check("relationships_pickup_locationid", "stage_green_trips", "warn",
              orphans.where(F.col("location_column") == "pickup_locationid")),
        Check("relationships_dropoff_locationid", "stage_green_trips", "warn",
              orphans.where(F.col("location_column") == "dropoff_locationid")),
        Check("accepted_values_payment_type", "stage_green_trips", "warn",
              payment_type_not_accepted(staged)),
        Check("not_null_revenue_monthly_total_amount", "monthly_zone_revenue", "error",
              null_total_groups(spark.table(version))),
    ]
    report = run_checks(spark, checks)
    publish_version(spark, f"{db}.dm_monthly_zone_revenue", version)
    return report


# ------------------------------------------------- reference SQL (DuckDB)
# Each constant states what a job returns, in DuckDB SQL over the raw
# tables registered as views under their own names.  Tests compare the
# Spark jobs with them.


def _staging_sql(table: str, pickup: str, dropoff: str, others: list[str], green: bool) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in others)
    trip_type = "CAST(trip_type AS BIGINT)" if green else "CAST(1 AS BIGINT)"
    ehail = "CAST(ehail_fee AS DECIMAL(38,9))" if green else "CAST(0 AS DECIMAL(38,9))"
    return f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY VendorID, {pickup} ORDER BY {order}) AS rn
  FROM {table} WHERE VendorID IS NOT NULL
)
SELECT
  md5(CAST(VendorID AS VARCHAR) || '-' || strftime({pickup}, '%Y-%m-%d %H:%M:%S.%f')) AS tripid,
  CAST(VendorID AS BIGINT) AS vendorid,
  CAST(RatecodeID AS BIGINT) AS ratecodeid,
  CAST(PULocationID AS BIGINT) AS pickup_locationid,
  CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
  {pickup} AS pickup_datetime,
  {dropoff} AS dropoff_datetime,
  store_and_fwd_flag,
  CAST(passenger_count AS BIGINT) AS passenger_count,
  CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance,
  {trip_type} AS trip_type,
  CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount,
  CAST(extra AS DECIMAL(38,9)) AS extra,
  CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax,
  CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount,
  CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount,
  {ehail} AS ehail_fee,
  CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
  CAST(total_amount AS DECIMAL(38,9)) AS total_amount,
  CAST(coalesce(payment_type, 0) AS BIGINT) AS payment_type,
  CASE coalesce(payment_type, 0)
    WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
    WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
    ELSE 'EMPTY' END AS payment_type_description
FROM ranked WHERE rn = 1"""


STAGE_GREEN_TRIPS_SQL = _staging_sql(
    "green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime",
    ["lpep_dropoff_datetime", "store_and_fwd_flag", "RatecodeID", "PULocationID", "DOLocationID",
     "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
     "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
     "trip_type", "congestion_surcharge"], green=True)

STAGE_YELLOW_TRIPS_SQL = _staging_sql(
    "yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime",
    ["tpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID",
     "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra",
     "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
     "congestion_surcharge"], green=False)

DIM_ZONES_SQL = """
SELECT CAST(LocationID AS BIGINT) AS locationid, Borough AS borough, Zone AS zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones"""

FACT_TRIPS_SQL = f"""
WITH green AS ({STAGE_GREEN_TRIPS_SQL}),
yellow AS ({STAGE_YELLOW_TRIPS_SQL}),
trips AS (
  SELECT *, 'Green' AS service_type FROM green
  UNION ALL
  SELECT *, 'Yellow' AS service_type FROM yellow
),
zones AS (SELECT * FROM ({DIM_ZONES_SQL}) WHERE borough != 'Unknown')
SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid,
  t.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
  t.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
  t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count,
  t.trip_distance, t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
  t.tolls_amount, t.ehail_fee, t.improvement_surcharge, t.total_amount,
  t.payment_type, t.payment_type_description
FROM trips t
JOIN zones pz ON t.pickup_locationid = pz.locationid
JOIN zones dz ON t.dropoff_locationid = dz.locationid"""

# Mean of a decimal(38,9) column as decimal(38,13), rounded half up, in
# exact integer arithmetic (DuckDB's avg of a decimal is a double).
_EXACT_MEAN = """CASE WHEN count({c}) = 0 THEN NULL ELSE CAST(
    (CASE WHEN sum(CAST({c} * 1000000000 AS HUGEINT)) < 0 THEN '-' ELSE '' END)
    || CAST((abs(sum(CAST({c} * 1000000000 AS HUGEINT))) * 20000 + count({c})) // (2 * count({c}))
            // 10000000000000 AS VARCHAR)
    || '.'
    || lpad(CAST((abs(sum(CAST({c} * 1000000000 AS HUGEINT))) * 20000 + count({c})) // (2 * count({c}))
            % 10000000000000 AS VARCHAR), 13, '0')
  AS DECIMAL(38,13)) END"""

MONTHLY_ZONE_REVENUE_SQL = f"""
WITH fact AS ({FACT_TRIPS_SQL})
SELECT pickup_zone AS revenue_zone,
  date_trunc('month', pickup_datetime) AS revenue_month,
  service_type,
  sum(fare_amount) AS revenue_monthly_fare,
  sum(extra) AS revenue_monthly_extra,
  sum(mta_tax) AS revenue_monthly_mta_tax,
  sum(tip_amount) AS revenue_monthly_tip_amount,
  sum(tolls_amount) AS revenue_monthly_tolls_amount,
  sum(ehail_fee) AS revenue_monthly_ehail_fee,
  sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
  sum(total_amount) AS revenue_monthly_total_amount,
  count(*) AS total_monthly_trips,
  avg(passenger_count) AS avg_monthly_passenger_count,
  {_EXACT_MEAN.format(c="trip_distance")} AS avg_monthly_trip_distance
FROM fact
GROUP BY 1, 2, 3"""

STAGE_TRIPS_TEST_RUN_SQL = f"""
(SELECT *, 'Green' AS service_type FROM ({STAGE_GREEN_TRIPS_SQL}) ORDER BY tripid LIMIT 100)
UNION ALL
(SELECT *, 'Yellow' AS service_type FROM ({STAGE_YELLOW_TRIPS_SQL}) ORDER BY tripid LIMIT 100)"""

CHECK_TRIPID_UNIQUE_SQL = f"""
SELECT tripid, count(*) AS occurrences FROM ({STAGE_GREEN_TRIPS_SQL})
WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1"""

CHECK_PAYMENT_TYPE_ACCEPTED_SQL = f"""
SELECT tripid, payment_type FROM ({STAGE_GREEN_TRIPS_SQL})
WHERE payment_type NOT IN (1, 2, 3, 4, 5)"""

CHECK_ZONE_RELATIONSHIPS_SQL = f"""
WITH s AS ({STAGE_GREEN_TRIPS_SQL})
SELECT tripid, 'pickup_locationid' AS location_column, pickup_locationid AS location_id FROM s
WHERE pickup_locationid IS NOT NULL
  AND pickup_locationid NOT IN (SELECT LocationID FROM taxi_zones)
UNION ALL
SELECT tripid, 'dropoff_locationid', dropoff_locationid FROM s
WHERE dropoff_locationid IS NOT NULL
  AND dropoff_locationid NOT IN (SELECT LocationID FROM taxi_zones)"""

CHECK_MART_TOTAL_NOT_NULL_SQL = f"""
SELECT revenue_zone, revenue_month, service_type FROM ({MONTHLY_ZONE_REVENUE_SQL})
WHERE revenue_monthly_total_amount IS NULL"""

DATA_QUALITY_REPORT_SQL = f"""
SELECT check_name, model, severity, failures,
  CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM (
  SELECT 'unique_tripid' AS check_name, 'stage_green_trips' AS model, 'warn' AS severity,
    (SELECT count(*) FROM ({CHECK_TRIPID_UNIQUE_SQL})) AS failures
  UNION ALL
  SELECT 'not_null_tripid', 'stage_green_trips', 'warn',
    (SELECT count(*) FROM ({STAGE_GREEN_TRIPS_SQL}) WHERE tripid IS NULL)
  UNION ALL
  SELECT 'relationships_pickup_locationid', 'stage_green_trips', 'warn',
    (SELECT count(*) FROM ({CHECK_ZONE_RELATIONSHIPS_SQL}) WHERE location_column = 'pickup_locationid')
  UNION ALL
  SELECT 'relationships_dropoff_locationid', 'stage_green_trips', 'warn',
    (SELECT count(*) FROM ({CHECK_ZONE_RELATIONSHIPS_SQL}) WHERE location_column = 'dropoff_locationid')
  UNION ALL
  SELECT 'accepted_values_payment_type', 'stage_green_trips', 'warn',
    (SELECT count(*) FROM ({CHECK_PAYMENT_TYPE_ACCEPTED_SQL}))
  UNION ALL
  SELECT 'not_null_revenue_monthly_total_amount', 'monthly_zone_revenue', 'error',
    (SELECT count(*) FROM ({CHECK_MART_TOTAL_NOT_NULL_SQL}))
)"""

YELLOW_PAYMENT_MIX_BY_ZONE_SQL = f"""
SELECT z.zone AS pickup_zone, s.payment_type_description, count(*) AS trips,
  sum(s.total_amount) AS total_amount
FROM ({STAGE_YELLOW_TRIPS_SQL}) s LEFT JOIN ({DIM_ZONES_SQL}) z ON s.pickup_locationid = z.locationid
GROUP BY 1, 2"""

ZONE_PAIR_TRIP_COUNTS_SQL = f"""
SELECT pickup_zone, dropoff_zone, date_trunc('month', pickup_datetime) AS pickup_month, count(*) AS trips
FROM ({FACT_TRIPS_SQL}) GROUP BY ALL"""

ZONE_PAIR_TRAVEL_TIMES_SQL = f"""
SELECT pickup_zone, dropoff_zone, count(*) AS trips,
  list_sort(list(minutes))[count(*) // 2 + 1] AS median_minutes,
  list_sort(list(minutes))[9 * count(*) // 10 + 1] AS p90_minutes
FROM (SELECT *, date_diff('microsecond', pickup_datetime, dropoff_datetime) / 60e6 AS minutes FROM ({FACT_TRIPS_SQL}))
WHERE minutes > 0 GROUP BY ALL"""
