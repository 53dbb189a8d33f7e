"""Path readers, external tables, the UDF form of base ids and the stream producer."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from tripworks.functions import base_id
from tripworks.functions.udfs import base_id_udf
from tripworks.session import read_table
from tripworks.sinks.tables import materialize
from tripworks.sources.files import external_csv_table, format_for, read_by_extension


def test_format_by_suffix():
    assert format_for("/a/yellow_2019-01.csv.gz") == "csv"
    assert format_for("/a/x.CSV") == "csv"
    assert format_for("/a/x.parquet") == "parquet"
    with pytest.raises(ValueError):
        format_for("/a/x.csv.xlsx")


def test_read_by_extension_and_external_table(spark, scratch):
    # made-up monthly files
    text = "VendorID,fare_amount\n1,2.5\n2,\n"
    os.makedirs(f"{scratch}/m1")
    with gzip.open(f"{scratch}/m1/t.csv.gz", "wt") as f:
        f.write(text)
    with open(f"{scratch}/m1/u.csv", "w") as f:
        f.write(text)
    spark.createDataFrame([(1, 2.5)], "VendorID int, fare_amount double").write.parquet(f"{scratch}/p.parquet")
    assert read_by_extension(spark, f"{scratch}/m1/t.csv.gz", "VendorID int, fare_amount double").count() == 2
    assert read_by_extension(spark, f"{scratch}/p.parquet").count() == 1
    one = external_csv_table(spark, "ext_one", [f"{scratch}/m1"], "VendorID int, fare_amount double")
    assert sorted(tuple(r) for r in one.collect()) == [(1, 2.5), (1, 2.5), (2, None), (2, None)]
    many = external_csv_table(spark, "ext_many", [f"{scratch}/m1/*.csv", f"{scratch}/m1/*.gz"],
                              "VendorID int, fare_amount double")
    assert many.count() == 4


def test_udf_form_agrees_with_native(spark, sf_small):
    hv = read_table(spark, sf_small, "hvfhv_trips")
    bad = hv.where(~base_id(F.col("dispatching_base_num")).eqNullSafe(base_id_udf("dispatching_base_num")))
    assert bad.count() == 0


def test_materialize_view_and_table(spark):
    df = spark.range(5)
    assert materialize(df, "five_view").count() == 5
    assert materialize(df, "five_table", as_table=True).count() == 5
