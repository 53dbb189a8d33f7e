"""One key holding a third of the rows: results stay whole and the plans
reduce that key before the shuffle."""

import datetime as dt

from pyspark.sql import functions as F

from tripworks.operators.dedup import first_per_key
from tripworks.plans import dispatch, models


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _skewed_trips(spark, n=30000):
    # made-up trips: pickup zone 132 and vendor 2 at one pickup time hold a third of all rows
    rows = []
    base = dt.datetime(2020, 3, 1)
    for i in range(n):
        hot = i % 3 == 0
        rows.append((2 if hot else 1 + i % 2,
                     base if hot else base + dt.timedelta(minutes=i),
                     base + dt.timedelta(minutes=i + 10),
                     132 if hot else 1 + i % 260, 1 + i % 260, float(i % 50)))
    return spark.createDataFrame(rows, "VendorID int, p timestamp_ntz, d timestamp_ntz, "
                                       "PULocationID int, DOLocationID int, total_amount double")


def test_hot_key_dedup_keeps_one_row_and_limits_before_shuffle(spark):
    trips = _skewed_trips(spark).repartition(8)
    out = first_per_key(trips, ["VendorID", "p"])
    assert out.count() == trips.select("VendorID", "p").distinct().count()
    plan = _plan(out)
    assert plan.count("WindowGroupLimit") >= 2


def test_hot_group_is_partially_aggregated(spark):
    trips = _skewed_trips(spark).repartition(8)
    agg = trips.groupBy("PULocationID").agg(F.sum("total_amount").alias("s"), F.count(F.lit(1)).alias("n"))
    assert agg.where("PULocationID = 132").first().n >= 10000
    assert "partial_sum" in _plan(agg)


def test_hot_base_is_counted_whole(spark):
    # made-up trips where one base has a third of the rows
    rows = [("B00001" if i % 3 == 0 else f"B{i % 97:05d}", "HV0003") for i in range(9000)]
    df = spark.createDataFrame(rows, "dispatching_base_num string, hvfhs_license_num string")
    codes = dispatch.base_codes(df)
    assert codes.where("dispatching_base_num = 'B00001'").first().trips >= 3000
    assert codes.agg(F.sum("trips")).first()[0] == 9000
    assert "partial_count" in _plan(codes)


def test_mart_aggregates_before_shuffle(spark, sf_small):
    green, yellow, zones = models._raw(spark, sf_small)
    mart = models.monthly_zone_revenue(models.fact_trips(models.stage_trips(green, "green"),
                                                         models.stage_trips(yellow, "yellow"),
                                                         models.dim_zones(zones)))
    assert "partial_sum" in _plan(mart)
