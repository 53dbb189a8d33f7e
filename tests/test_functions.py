"""Column functions against plain-Python versions of the same rules."""

import hashlib
import zipfile

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tripworks.functions import base_id, payment_type_description, trip_key


def base_id_python(base):
    if base is None:
        return None
    rest = base[1:].strip(" ")
    if not rest or not all("0" <= c <= "9" for c in rest):
        return None
    n = int(rest)
    if n >= 2 ** 63:
        return None
    prefix = "s/" if n % 7 == 0 else "a/" if n % 3 == 0 else "e/"
    return prefix + format(n, "03x")


def test_base_id_documented_examples(spark):
    bases = ["B02875", "B02884", "B00021", "B00009", "B05000"]
    df = spark.createDataFrame([(b,) for b in bases], "b string")
    got = [r.id for r in df.select(base_id(F.col("b")).alias("id")).collect()]
    assert got == ["e/b3b", "s/b44", "s/015", "a/009", "e/1388"]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="B b0123456789x", max_size=9)), min_size=50, max_size=50))
def test_base_id_matches_python(spark, bases):
    df = spark.createDataFrame([(b,) for b in bases], "b string")
    got = [r.id for r in df.select(base_id(F.col("b")).alias("id")).collect()]
    assert got == [base_id_python(b) for b in bases]


def test_trip_key_is_md5_of_vendor_and_time(spark):
    df = spark.sql("select 2 as v, timestamp_ntz'2021-03-04 05:06:07.000123' as t")
    got = df.select(trip_key(F.col("v"), F.col("t")).alias("k")).first().k
    assert got == hashlib.md5(b"2-2021-03-04 05:06:07.000123").hexdigest()


def test_payment_labels(spark):
    df = spark.createDataFrame([(i,) for i in [None, 0, 1, 2, 3, 4, 5, 6, 7]], "p bigint")
    got = [r.d for r in df.select(payment_type_description(F.col("p")).alias("d")).collect()]
    assert got == ["EMPTY", "EMPTY", "Credit card", "Cash", "No charge", "Dispute", "Unknown",
                   "Voided trip", "EMPTY"]


def test_package_reaches_python_workers(spark):
    from pyspark import SparkFiles

    from tripworks.session import ship_package
    ship_package(spark)
    ship_package(spark)
    names = zipfile.ZipFile(SparkFiles.get("tripworks.zip")).namelist()
    assert "tripworks/sources/landing.py" in names and "tripworks/plans/scoring.py" in names
