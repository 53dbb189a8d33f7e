"""Revenue reports over raw green and yellow trips.

* :func:`union_trips` aligns both fleets on shared names and stacks them;
* :func:`monthly_location_revenue` is the batch report per pickup location
  id, month and fleet (no dedup, no zone lookup);
* :func:`hourly_zone_revenue` sums each fleet per pickup hour and location
  since a cutoff, and :func:`fleet_comparison` puts both fleets side by side
  with zone names attached.

Run the batch report from the command line::

    python -m tripworks.plans.reports --input_green G --input_yellow Y --output OUT
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripworks.functions import hour_start, month_start, ntz_literal
from tripworks.operators.columns import common_columns, rename_strict
from tripworks.session import build_session, fresh_dir, read_table, table_database
from tripworks.sinks.tables import replace_table

#: Default lower bound (inclusive) on pickup time for the hourly reports.
HOURLY_CUTOFF = dt.datetime(2020, 1, 1)

#: Money columns summed by the monthly report, and their output names.
REPORT_SUMS = [
    ("fare_amount", "revenue_monthly_fare"),
    ("extra", "revenue_monthly_extra"),
    ("mta_tax", "revenue_monthly_mta_tax"),
    ("tip_amount", "revenue_monthly_tip_amount"),
    ("tolls_amount", "revenue_monthly_tolls_amount"),
    ("improvement_surcharge", "revenue_monthly_improvement_surcharge"),
    ("total_amount", "revenue_monthly_total_amount"),
]


def union_trips(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Both fleets with shared pickup / dropoff names, stacked and tagged.

    Keeps the columns both fleets have, in green's order, then adds
    service_type 'green' or 'yellow'.
    """
    g = rename_strict(green, {"lpep_pickup_datetime": "pickup_datetime",
                              "lpep_dropoff_datetime": "dropoff_datetime"})
    y = rename_strict(yellow, {"tpep_pickup_datetime": "pickup_datetime",
                               "tpep_dropoff_datetime": "dropoff_datetime"})
    shared = common_columns(g, y)
    return (g.select(*shared).withColumn("service_type", F.lit("green"))
             .unionByName(y.select(*shared).withColumn("service_type", F.lit("yellow"))))


def count_by_service(trips: DataFrame) -> DataFrame:
    """Rows per service_type."""
    return trips.groupBy("service_type").count()


def monthly_location_revenue(trips: DataFrame) -> DataFrame:
    """Double sums and means per pickup location id, calendar month and fleet."""
    return (trips.groupBy(F.col("PULocationID").alias("revenue_zone"),
                          month_start(F.col("pickup_datetime")).alias("revenue_month"),
                          "service_type")
                 .agg(*[F.sum(src).alias(dst) for src, dst in REPORT_SUMS],
                      F.avg("passenger_count").alias("avg_monthly_passenger_count"),
                      F.avg("trip_distance").alias("avg_monthly_trip_distance")))


def hourly_revenue(trips: DataFrame, pickup: str, cutoff: dt.datetime = HOURLY_CUTOFF) -> DataFrame:
    """Total amount and trip count per pickup hour and pickup location.

    The cutoff is a plain comparison on the stored timestamp, so it is
    pushed down to the Parquet scan.
    """
    return (trips.where(F.col(pickup).isNotNull() & (F.col(pickup) >= ntz_literal(cutoff)))
                 .groupBy(hour_start(F.col(pickup)).alias("hour"), F.col("PULocationID").alias("zone"))
                 .agg(F.sum("total_amount").alias("amount"),
                      F.count(F.lit(1)).alias("number_records")))


def hourly_zone_revenue(green: DataFrame, yellow: DataFrame,
                        cutoff: dt.datetime = HOURLY_CUTOFF) -> DataFrame:
    """Hourly revenue of both fleets, tagged by service_type."""
    return (hourly_revenue(green, "lpep_pickup_datetime", cutoff)
            .select(F.lit("green").alias("service_type"), "*")
            .unionByName(hourly_revenue(yellow, "tpep_pickup_datetime", cutoff)
                         .select(F.lit("yellow").alias("service_type"), "*")))


def align_fleets(green_hourly: DataFrame, yellow_hourly: DataFrame) -> DataFrame:
    """Full outer join of two hourly tables on (hour, zone).

    A side with no row for a pair leaves its columns NULL.
    """
    g = green_hourly.select("hour", F.col("zone").alias("zones"),
                            F.col("amount").alias("green_amount"),
                            F.col("number_records").alias("green_number_records"))
    y = yellow_hourly.select("hour", F.col("zone").alias("zones"),
                             F.col("amount").alias("yellow_amount"),
                             F.col("number_records").alias("yellow_number_records"))
    return g.join(y, ["hour", "zones"], "full")


def attach_zone_names(aligned: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep pairs whose location id is in the lookup and add its names."""
    lookup = zones.select(F.col("LocationID").alias("zones"),
                                             "Borough", "Zone", "service_zone")
    return aligned.join(lookup, "zones", "inner").select(
        "hour", "zones", "green_amount", "green_number_records", "yellow_amount",
        "yellow_number_records", "Borough", "Zone", "service_zone")


#: Labels of green trip types; NULL and other codes are 'Unknown'.
TRIP_TYPE_LABELS = {1: "Street-hail", 2: "Dispatch"}


def trip_type_share(green: DataFrame) -> DataFrame:
    """Green trips per pickup month and trip type, with the type's share.

    Trips are counted per (month, type) first; the share divides by the
    month total over those few aggregated rows, so the window never sees
    trip rows.
    """
    label = F.lit("Unknown")
    for code, name in reversed(list(TRIP_TYPE_LABELS.items())):
        label = F.when(F.col("trip_type") == code, F.lit(name)).otherwise(label)
    counted = (green.groupBy(month_start(F.col("lpep_pickup_datetime")).alias("trip_month"),
                             label.alias("trip_type"))
                    .agg(F.count(F.lit(1)).alias("trips")))
    month = Window.partitionBy("trip_month")
    return counted.withColumn("share", F.col("trips") / F.sum("trips").over(month))


def write_single_file(df: DataFrame, path: str) -> None:
    """Write a small report as one Parquet file, replacing what was there.

    ``repartition(1)`` adds a final exchange, so the aggregation before it
    still runs with full parallelism.
    """
    df.repartition(1).write.mode("overwrite").parquet(path)


# ------------------------------------------------------------------ jobs

def union_green_yellow_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both fleets stacked on shared columns, tagged by service."""
    return union_trips(read_table(spark, data_dir, "green_trips"),
                       read_table(spark, data_dir, "yellow_trips"))


def trip_count_by_service_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per fleet in the stacked trips."""
    return count_by_service(union_green_yellow_trips_job(spark, data_dir))


def monthly_location_revenue_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly report written as a single Parquet file and read back."""
    out = fresh_dir(spark, "monthly_location_revenue_report")
    write_single_file(monthly_location_revenue(union_green_yellow_trips_job(spark, data_dir)), out)
    return spark.read.parquet(out)


def hourly_zone_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue per fleet since the default cutoff."""
    return hourly_zone_revenue(read_table(spark, data_dir, "green_trips"),
                               read_table(spark, data_dir, "yellow_trips"))


def hourly_fleet_revenue_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and yellow hourly revenue side by side, with zone names.

    Each fleet's hourly table is stored bucketed on (hour, zone), so the
    full outer join between them reads co-located buckets without a
    shuffle; the combined table and the named result are stored too.
    """
    db = table_database(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    green = replace_table(hourly_revenue(read_table(spark, data_dir, "green_trips"), "lpep_pickup_datetime"),
                          f"{db}.hourly_revenue_green", bucket_by=["hour", "zone"], buckets=buckets)
    yellow = replace_table(hourly_revenue(read_table(spark, data_dir, "yellow_trips"), "tpep_pickup_datetime"),
                           f"{db}.hourly_revenue_yellow", bucket_by=["hour", "zone"], buckets=buckets)
    combined = replace_table(align_fleets(green, yellow), f"{db}.hourly_revenue_combined")
    named = attach_zone_names(combined, read_table(spark, data_dir, "taxi_zones"))
    return replace_table(named, f"{db}.hourly_revenue_named")


def green_trip_type_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips per month by trip type, with each type's share."""
    return trip_type_share(read_table(spark, data_dir, "green_trips"))


def main(argv: list[str] | None = None) -> None:
    """Command line: monthly report from green and yellow Parquet inputs."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--input_green", required=True)
    parser.add_argument("--input_yellow", required=True)
    parser.add_argument("--output", required=True, help="Parquet folder, or a table name with --table")
    parser.add_argument("--table", action="store_true", help="publish as a catalog table instead")
    parser.add_argument("--format", default="parquet", help="format of the table, a file format or a warehouse connector")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="option of that format; may be repeated")
    args = parser.parse_args(argv)
    spark = build_session()
    report = monthly_location_revenue(union_trips(spark.read.parquet(args.input_green),
                                                  spark.read.parquet(args.input_yellow)))
    if args.table:
        replace_table(report, args.output, fmt=args.format, options=dict(x.split("=", 1) for x in args.option))
    else:
        write_single_file(report, args.output)



# ------------------------------------------------- reference SQL (DuckDB)

_UNION_COLUMNS = (
    "VendorID, {p} AS pickup_datetime, {d} AS dropoff_datetime, store_and_fwd_flag, RatecodeID, "
    "PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, "
    "tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type, "
    "congestion_surcharge"
)

UNION_GREEN_YELLOW_TRIPS_SQL = f"""
SELECT {_UNION_COLUMNS.format(p="lpep_pickup_datetime", d="lpep_dropoff_datetime")}, 'green' AS service_type
FROM green_trips
UNION ALL
SELECT {_UNION_COLUMNS.format(p="tpep_pickup_datetime", d="tpep_dropoff_datetime")}, 'yellow' AS service_type
FROM yellow_trips"""

TRIP_COUNT_BY_SERVICE_SQL = f"""
SELECT service_type, count(*) AS count FROM ({UNION_GREEN_YELLOW_TRIPS_SQL}) GROUP BY 1"""

MONTHLY_LOCATION_REVENUE_REPORT_SQL = f"""
SELECT PULocationID AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month,
  service_type,
  sum(fare_amount) AS revenue_monthly_fare, sum(extra) AS revenue_monthly_extra,
  sum(mta_tax) AS revenue_monthly_mta_tax, sum(tip_amount) AS revenue_monthly_tip_amount,
  sum(tolls_amount) AS revenue_monthly_tolls_amount,
  sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
  sum(total_amount) AS revenue_monthly_total_amount,
  avg(passenger_count) AS avg_monthly_passenger_count,
  avg(trip_distance) AS avg_monthly_trip_distance
FROM ({UNION_GREEN_YELLOW_TRIPS_SQL}) GROUP BY 1, 2, 3"""

_HOURLY = """
SELECT '{s}' AS service_type, date_trunc('hour', {p}) AS hour, PULocationID AS zone,
  sum(total_amount) AS amount, count(*) AS number_records
FROM {t} WHERE {p} IS NOT NULL AND {p} >= TIMESTAMP '2020-01-01 00:00:00'
GROUP BY 1, 2, 3"""

HOURLY_ZONE_REVENUE_SQL = (
    _HOURLY.format(s="green", p="lpep_pickup_datetime", t="green_trips")
    + "\nUNION ALL"
    + _HOURLY.format(s="yellow", p="tpep_pickup_datetime", t="yellow_trips")
)

HOURLY_FLEET_REVENUE_COMPARISON_SQL = f"""
WITH g AS ({_HOURLY.format(s="green", p="lpep_pickup_datetime", t="green_trips")}),
y AS ({_HOURLY.format(s="yellow", p="tpep_pickup_datetime", t="yellow_trips")}),
j AS (
  SELECT coalesce(g.hour, y.hour) AS hour, coalesce(g.zone, y.zone) AS zones,
    g.amount AS green_amount, g.number_records AS green_number_records,
    y.amount AS yellow_amount, y.number_records AS yellow_number_records
  FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone
)
SELECT j.*, z.Borough, z.Zone, z.service_zone
FROM j JOIN taxi_zones z ON j.zones = z.LocationID"""


GREEN_TRIP_TYPE_SHARE_SQL = """
SELECT trip_month, trip_type, trips, trips / sum(trips) OVER (PARTITION BY trip_month) AS share
FROM (
  SELECT date_trunc('month', lpep_pickup_datetime) AS trip_month,
    CASE trip_type WHEN 1 THEN 'Street-hail' WHEN 2 THEN 'Dispatch' ELSE 'Unknown' END AS trip_type,
    count(*) AS trips
  FROM green_trips GROUP BY 1, 2
)"""

if __name__ == "__main__":
    main()
