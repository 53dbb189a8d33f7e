"""Reports, dispatch, layout, cleaning and load jobs against reference SQL."""

import pytest

from tests.compare import duck
from tripworks.plans import cleaning, dispatch, reports


def test_rename_of_missing_column_raises(spark):
    from tripworks.operators.columns import rename_strict
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        rename_strict(df, {"tpep_pickup_datetime": "pickup_datetime"})


def test_normalize_names_rejects_collisions(spark):
    from tripworks.operators.columns import normalize_names
    df = spark.createDataFrame([(1, 2, 3)], "`Pick Up` int, `pick-up` int, VendorID int")
    with pytest.raises(ValueError):
        normalize_names(df)
    assert normalize_names(df.drop("pick-up")).columns == ["pick-up", "vendorid"]


def test_run_dated_export_replaces_only_its_date(spark, sf_small, scratch):
    import datetime as dt
    from tripworks.session import read_table
    from tripworks.sinks.files import write_run_dated
    df = read_table(spark, sf_small, "yellow_trips")
    n = df.count()
    write_run_dated(df, scratch, dt.date(2024, 1, 1))
    write_run_dated(df, scratch, dt.date(2024, 1, 2))
    again = write_run_dated(df, scratch, dt.date(2024, 1, 1))
    assert again.count() == n
    assert spark.read.parquet(scratch).count() == 2 * n


def test_clean_export_reports_removed_rows(spark, sf_small, scratch):
    from tripworks.plans.cleaning import drop_empty_rides
    from tripworks.session import read_table
    kept, seen = drop_empty_rides(read_table(spark, sf_small, "yellow_trips"))
    kept.write.parquet(scratch + "/kept")
    zero = duck(sf_small).execute("select count(*) from yellow_trips where passenger_count = 0").fetchall()[0][0]
    assert seen.get["zero_passengers"] == zero


def test_monthly_report_is_published_in_the_format_asked_for(spark, sf_small):
    green, yellow = (f"{sf_small}/{x}_trips.parquet" for x in ("green", "yellow"))
    reports.main(["--input_green", green, "--input_yellow", yellow, "--output", "published_report", "--table", "--format", "orc", "--option", "compression=zlib"])
    table = spark.table("published_report")
    assert all(x.endswith(".zlib.orc") for x in table.inputFiles())
    assert table.count() == reports.monthly_location_revenue_report_job(spark, sf_small).count()
