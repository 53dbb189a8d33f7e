"""Deliveries of monthly trip files, their corrections, and a revenue mart that keeps up with them.

A delivery is all files of one day, service and month, in a folder named for
the day: ``.../<yyyy-mm-dd>/.../<service>_tripdata_<yyyy-mm>...``.  It counts as a
whole: it is published if every file is sound, and then replaces what its month
showed before.  The rows of all published deliveries are kept apart from the
published months, so every comparison and every repeated run starts from the
same data.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripworks.functions import month_start
from tripworks.operators.quality import DataQualityError
from tripworks.plans.landing import check_files, typed_rows, write_months
from tripworks.plans.models import FLEET_TIMES, dim_zones, fact_trips, monthly_zone_revenue, null_total_groups, stage_trips
from tripworks.schemas import GREEN_DDL, MART_DDL, YELLOW_DDL, column_names
from tripworks.session import fresh_dir, table_database
from tripworks.sinks.tables import new_version, publish_version, replace_table
from tripworks.sources.landing import read_landing

DELIVERY = ["service", "year", "month", "delivered_on"]
LAYOUTS = {"green": GREEN_DDL, "yellow": YELLOW_DDL}


def _delivered_on(path: F.Column) -> F.Column:
    return F.regexp_extract(path, r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).try_cast("date").alias("delivered_on")


def take_in(files: DataFrame, root: str) -> DataFrame:
    """Check all deliveries and keep the typed rows of the sound ones below ``root``; one row per delivery.

    Returns ``service, year, month, delivered_on, files, status, rows_written``
    and ``replaced_on``, the day of the delivery that takes a published one's
    place (NULL for the current one).
    """
    spark = files.sparkSession
    files = files.where(_delivered_on(F.col("path")).isNotNull())
    report, states = check_files(files, f"{root}/files")
    whole = (report.where("month IS NOT NULL").groupBy("service", "year", "month", _delivered_on(F.col("path")))
             .agg(F.count(F.lit(1)).alias("files"), F.every(F.col("status") == "ok").alias("sound"), F.sum("rows_written").alias("rows_written")))
    later = Window.partitionBy("service", "year", "month", "sound").orderBy("delivered_on")
    found = whole.select(*DELIVERY, "files", F.when(F.col("sound"), "published").otherwise("rejected").alias("status"),
                         F.when(F.col("sound"), F.col("rows_written")).otherwise(F.lit(0)).alias("rows_written"),
                         F.when(F.col("sound"), F.lead("delivered_on").over(later)).alias("replaced_on"))
    found.write.mode("overwrite").parquet(f"{root}/deliveries")
    found = spark.read.parquet(f"{root}/deliveries")
    published = found.where("status = 'published'").select(*DELIVERY, "replaced_on")
    for service in LAYOUTS:
        sound = states.join(report.where("status = 'ok'").select("path"), "path", "left_semi")
        rows = typed_rows(sound, service).select("*", _delivered_on(F.col("path"))).drop("path")
        rows = rows.join(published.where(F.col("service") == service).drop("service"), ["year", "month", "delivered_on"])
        rows.write.mode("overwrite").partitionBy("delivered_on").parquet(f"{root}/rows/{service}")
    return found


def delivered_rows(spark: SparkSession, root: str, service: str) -> DataFrame:
    """Rows of a service's published deliveries, with ``year, month, delivered_on, replaced_on``."""
    layout = f"{LAYOUTS[service]}, year int, month int, replaced_on date, delivered_on date"
    return spark.read.schema(layout).parquet(f"{root}/rows/{service}")


def changed_rows(rows: DataFrame, service: str) -> DataFrame:
    """What each delivery changed: the month's rows that it brought (``change`` > 0) or dropped (< 0), and how many copies.

    A row counts for its own delivery and against the one that replaces it, so
    equal rows of both cancel out in one aggregation, without a join.
    """
    values = column_names(LAYOUTS[service])
    sides = F.explode(F.array(F.struct(F.col("delivered_on").alias("on"), F.lit(1).alias("n")),
                              F.struct(F.col("replaced_on").alias("on"), F.lit(-1).alias("n")))).alias("side")
    moved = rows.select(*values, "year", "month", sides).where("side.on IS NOT NULL")
    return (moved.groupBy(*values, "year", "month", F.col("side.on").alias("delivered_on")).agg(F.sum("side.n").alias("change"))
            .where("change != 0").withColumn("service", F.lit(service)))


def delivery_report(spark: SparkSession, found: DataFrame, root: str) -> DataFrame:
    """One row per delivery with the rows it added and removed; a rejected one changes nothing."""
    changes = reduce(DataFrame.union, (
        changed_rows(delivered_rows(spark, root, service), service).groupBy(*DELIVERY).agg(
            F.sum(F.greatest("change", F.lit(0))).alias("rows_added"), F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("rows_removed"))
        for service in LAYOUTS))
    return found.drop("replaced_on").join(changes, DELIVERY, "left").fillna(0, ["rows_added", "rows_removed"])


def publish_months(spark: SparkSession, root: str, out_root: str) -> None:
    """Show each month's newest published delivery under ``out_root/<service>/year=/month=``."""
    for service in LAYOUTS:
        current = delivered_rows(spark, root, service).where("replaced_on IS NULL")
        write_months(current.drop("replaced_on", "delivered_on"), f"{out_root}/{service}")


# ------------------------------------------------------------------ the mart

def _published_at(rows: DataFrame, day: dt.date) -> DataFrame:
    """Rows that the months showed at the end of a day."""
    return rows.where((F.col("delivered_on") <= F.lit(day)) & (F.col("replaced_on").isNull() | (F.col("replaced_on") > F.lit(day))))


def changed_pickup_months(spark: SparkSession, root: str, day: dt.date) -> list[dt.datetime]:
    """Calendar months of the pickups of all rows that a day's deliveries brought or dropped: a few dates."""
    found = set()
    for service in LAYOUTS:
        rows = delivered_rows(spark, root, service).where((F.col("delivered_on") == F.lit(day)) | (F.col("replaced_on") == F.lit(day)))
        changes = changed_rows(rows, service).where(F.col("delivered_on") == F.lit(day))
        pickup = FLEET_TIMES[service][0]
        found.update(x[0] for x in changes.select(month_start(F.col(pickup))).distinct().collect())
    return sorted(x for x in found if x is not None)


def refresh_mart(spark: SparkSession, root: str, zones: DataFrame, mart: str, day: dt.date) -> DataFrame:
    """Bring the mart up to date with one day's deliveries.

    Only one trip per vendor and pickup time counts, whatever file it stands
    in.  So a changed row can affect other trips of its pickup month, but no
    other month: changed months are computed anew from all published rows,
    the others are kept.  A NULL monthly total ends the run and leaves the
    mart as it was.
    """
    months = changed_pickup_months(spark, root, day)
    old = spark.table(mart)
    if not months:
        return old
    staged = {}
    for service, layout in LAYOUTS.items():
        rows = _published_at(delivered_rows(spark, root, service), day)
        touched = rows.where(month_start(F.col(FLEET_TIMES[service][0])).isin(months))
        staged[service] = stage_trips(touched.select(*column_names(layout)), service)
    fresh = monthly_zone_revenue(fact_trips(staged["green"], staged["yellow"], dim_zones(zones)))
    version = new_version(old.where(~F.col("revenue_month").isin(months)).unionByName(fresh), mart)
    if null_total_groups(spark.table(version)).limit(1).count() > 0:
        raise DataQualityError(f"monthly totals are NULL after the deliveries of {day}")
    return publish_version(spark, mart, version)


# ------------------------------------------------------------------ jobs

def apply_trip_deliveries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the deliveries of a folder, and report what each one changed."""
    root = fresh_dir(spark, "deliveries")
    found = take_in(read_landing(spark, folder), root)
    publish_months(spark, root, f"{root}/published")
    return delivery_report(spark, found, root)


def refresh_revenue_mart_job(spark: SparkSession, folder: str, zones: DataFrame) -> DataFrame:
    """The monthly revenue mart after all deliveries of a folder, brought up to date day by day."""
    root, mart = fresh_dir(spark, "deliveries"), f"{table_database(spark)}.dm_delivered_zone_revenue"
    found = take_in(read_landing(spark, folder), root)
    table = replace_table(spark.createDataFrame([], MART_DDL), mart)
    for (day,) in found.where("status = 'published'").select("delivered_on").distinct().orderBy("delivered_on").collect():
        table = refresh_mart(spark, root, zones, mart, day)
    return table
