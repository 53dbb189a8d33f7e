"""What row comparisons cannot see: pruning, pushdown, file counts, sort order."""

import glob
import os

import pyarrow.parquet as pq

from tripworks.plans import dispatch, reports
from tripworks.session import read_table


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_dispatch_trips_are_spread_over_24_files(spark, scratch, sf_small):
    typed = read_table(spark, sf_small, "hvfhv_trips")
    dispatch.store_spread(typed, scratch)
    assert len(glob.glob(f"{scratch}/*.parquet")) == 24


def test_report_is_a_single_file(spark, scratch, sf_small):
    trips = reports.union_green_yellow_trips_job(spark, sf_small)
    reports.write_single_file(reports.monthly_location_revenue(trips), scratch)
    assert len(glob.glob(f"{scratch}/*.parquet")) == 1


def test_fleet_join_reads_buckets_without_shuffle(spark, sf_small):
    reports.hourly_fleet_revenue_comparison_job(spark, sf_small)
    joined = reports.align_fleets(spark.table("tripworks.hourly_revenue_green"),
                                  spark.table("tripworks.hourly_revenue_yellow"))
    plan = _plan(joined)
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert "Exchange" not in plan


def test_busy_date_is_split_and_removed_rides_are_counted_once(spark, scratch, caplog):
    import logging

    from tripworks.plans.cleaning import clean_yellow_export
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    trips = spark.range(60000).selectExpr("CAST(id % 10 AS INT) AS passenger_count", "uuid() AS note",
                                          "TIMESTAMP_NTZ'2020-01-01 00:00:00' AS tpep_pickup_datetime").repartition(8)
    try:
        spark.conf.set(size, "200k")
        with caplog.at_level(logging.INFO):
            clean_yellow_export(trips, f"{scratch}/stage", "busy_date")
    finally:
        spark.conf.set(size, before)
    assert "removed 6000 zero-passenger rows of 60000; stored 54000" in caplog.text
    assert len(glob.glob(f"{scratch}/stage/tpep_pickup_date=2020-01-01/*.parquet")) > 1


def test_earlier_frames_outlive_a_replacement(spark):
    from tripworks.session import table_database
    from tripworks.sinks.tables import old_versions, replace_table
    name = f"{table_database(spark)}.replaced"
    first = replace_table(spark.range(3), name)
    second = replace_table(spark.table(name).selectExpr("id + 1 AS id", "'x' AS added"), name)
    assert [x.id for x in first.orderBy("id").collect()] == [0, 1, 2]
    assert sorted(map(tuple, spark.table(name).collect())) == sorted(map(tuple, second.collect())) == [(1, "x"), (2, "x"), (3, "x")]
    assert len(old_versions(spark, name)) == 1
