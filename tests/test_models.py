"""Star-schema models against their reference SQL, plus plan shape."""

import pytest

from tests.compare import assert_same, duck
from tripworks.plans import models as m

CASES = [
    (m.stage_green_trips_job, m.STAGE_GREEN_TRIPS_SQL),
    (m.stage_yellow_trips_job, m.STAGE_YELLOW_TRIPS_SQL),
    (m.stage_trips_test_run_job, m.STAGE_TRIPS_TEST_RUN_SQL),
    (m.build_dim_zones_job, m.DIM_ZONES_SQL),
    (m.build_fact_trips_job, m.FACT_TRIPS_SQL),
    (m.monthly_zone_revenue_job, m.MONTHLY_ZONE_REVENUE_SQL),
    (m.check_tripid_unique_job, m.CHECK_TRIPID_UNIQUE_SQL),
    (m.check_payment_type_accepted_job, m.CHECK_PAYMENT_TYPE_ACCEPTED_SQL),
    (m.check_zone_relationships_job, m.CHECK_ZONE_RELATIONSHIPS_SQL),
    (m.check_mart_total_not_null_job, m.CHECK_MART_TOTAL_NOT_NULL_SQL),
    (m.data_quality_report_job, m.DATA_QUALITY_REPORT_SQL),
    (m.yellow_payment_mix_by_zone_job, m.YELLOW_PAYMENT_MIX_BY_ZONE_SQL),
    (m.zone_pair_trip_counts_job, m.ZONE_PAIR_TRIP_COUNTS_SQL),
    (m.zone_pair_travel_times_job, m.ZONE_PAIR_TRAVEL_TIMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), duck(sf_small), sql)


def test_mart_on_odd_rows(spark, odd_dir):
    assert_same(m.monthly_zone_revenue_job(spark, odd_dir), duck(odd_dir), m.MONTHLY_ZONE_REVENUE_SQL)


def test_mart_schema(spark, sf_small):
    from tripworks.schemas import MART_DDL, columns
    got = [(f.name, f.dataType.simpleString()) for f in m.monthly_zone_revenue_job(spark, sf_small).schema]
    assert got == columns(MART_DDL)


def test_staging_survivor_is_first_by_other_columns(spark):
    # made-up rows: one key with three candidates and an exact repeat
    rows = [
        (1, "2020-01-01 10:00:00", "2020-01-01 10:30:00", 5.0, None),
        (1, "2020-01-01 10:00:00", "2020-01-01 10:20:00", 9.0, 2),
        (1, "2020-01-01 10:00:00", "2020-01-01 10:20:00", 9.0, 2),
        (1, "2020-01-01 10:00:00", "2020-01-01 10:20:00", None, 1),
        (None, "2020-01-01 10:00:00", "2020-01-01 10:20:00", 1.0, 1),
    ]
    df = spark.createDataFrame(rows, "VendorID int, t string, d string, total_amount double, payment_type int")
    df = df.selectExpr("VendorID", "cast(t as timestamp_ntz) tpep_pickup_datetime",
                       "cast(d as timestamp_ntz) tpep_dropoff_datetime", "total_amount", "payment_type")
    from tripworks.operators.dedup import first_per_key
    out = first_per_key(df.where("VendorID is not null"), ["VendorID", "tpep_pickup_datetime"]).collect()
    assert len(out) == 1
    assert out[0].total_amount == 9.0 and out[0].payment_type == 2


def test_dedup_plans_partial_group_limit(spark, sf_small):
    plan = m.stage_green_trips_job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_fact_broadcasts_zones(spark, sf_small):
    green, yellow, zones = m._raw(spark, sf_small)
    fact = m.fact_trips(m.stage_trips(green, "green"), m.stage_trips(yellow, "yellow"), m.dim_zones(zones))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_quality_report_warns_without_failing(spark, sf_small):
    rows = {r.check_name: r for r in m.data_quality_report_job(spark, sf_small).collect()}
    assert set(rows) == {
        "unique_tripid", "not_null_tripid", "relationships_pickup_locationid",
        "relationships_dropoff_locationid", "accepted_values_payment_type",
        "not_null_revenue_monthly_total_amount"}
    for r in rows.values():
        assert r.status == ("pass" if r.failures == 0 else r.severity)


def test_error_check_fails_the_run(spark):
    from tripworks.operators.quality import Check, DataQualityError, run_checks
    # made-up mart row with a NULL total
    bad = spark.createDataFrame([("x", None)], "revenue_zone string, revenue_monthly_total_amount double")
    warn = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(DataQualityError):
        run_checks(spark, [Check("w", "m", "warn", warn),
                           Check("e", "m", "error", bad.where("revenue_monthly_total_amount is null"))])
    report = run_checks(spark, [Check("w", "m", "warn", warn)]).collect()
    assert report[0].status == "warn"


def test_results_do_not_depend_on_session_time_zone(spark, sf_small):
    from tripworks.plans import reports
    con = duck(sf_small)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(m.monthly_zone_revenue_job(spark, sf_small), con, m.MONTHLY_ZONE_REVENUE_SQL)
        assert_same(reports.hourly_zone_revenue_job(spark, sf_small), con, reports.HOURLY_ZONE_REVENUE_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_route_counts_add_up_to_the_fact_and_the_mart(spark, sf_small):
    from pyspark.sql import functions as F
    routes = m.zone_pair_trip_counts_job(spark, sf_small)
    assert routes.agg(F.sum("trips")).first()[0] == m.build_fact_trips_job(spark, sf_small).count()
    by_zone = routes.groupBy("pickup_zone", "pickup_month").agg(F.sum("trips"))
    mart = m.monthly_zone_revenue_job(spark, sf_small).groupBy("revenue_zone", "revenue_month").agg(F.sum("total_monthly_trips"))
    assert sorted(map(tuple, by_zone.collect())) == sorted(map(tuple, mart.collect()))


def test_travel_times_on_odd_rows(spark, odd_dir):
    assert_same(m.zone_pair_travel_times_job(spark, odd_dir), duck(odd_dir), m.ZONE_PAIR_TRAVEL_TIMES_SQL)


def test_failing_check_keeps_the_published_mart(spark, sf_small, monkeypatch):
    from tripworks.operators.quality import DataQualityError
    before = m.monthly_zone_revenue_job(spark, sf_small).count()
    real = m.monthly_zone_revenue
    monkeypatch.setattr(m, "monthly_zone_revenue", lambda fact: real(fact).selectExpr("* except (revenue_monthly_total_amount)", "cast(null as double) revenue_monthly_total_amount"))
    for job in (m.monthly_zone_revenue_job, m.data_quality_report_job):
        with pytest.raises(DataQualityError):
            job(spark, sf_small)
    mart = spark.table("tripworks.dm_monthly_zone_revenue")
    assert mart.count() == before and mart.where("revenue_monthly_total_amount IS NULL").count() == 0
