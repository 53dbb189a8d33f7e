"""Load trip files into a relational table and query it.

The target is the database named by the session setting
``spark.tripworks.jdbc.url`` (user and password in
``spark.tripworks.jdbc.user`` / ``spark.tripworks.jdbc.password``).
Without that setting the session catalog is the relational store: the
table is created or replaced there from the data's column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripworks.session import read_table, table_database
from tripworks.sinks.tables import replace_table
from tripworks.sources.files import read_by_extension
from tripworks.sources.jdbc import LOAD_BATCH, load_to_database, query_database

#: Name of the loaded yellow trip table.
TRIPS_TABLE = "yellow_taxi_trips"


def _jdbc(spark: SparkSession):
    url = spark.conf.get("spark.tripworks.jdbc.url", None)
    props = {}
    for key in ("user", "password", "driver"):
        value = spark.conf.get(f"spark.tripworks.jdbc.{key}", None)
        if value:
            props[key] = value
    return url, props


def load_trips(spark: SparkSession, trips: DataFrame, table: str = TRIPS_TABLE) -> DataFrame:
    """Replace ``table`` with ``trips`` and return the table read back."""
    url, props = _jdbc(spark)
    if url:
        load_to_database(trips, url, table, props, batch_size=LOAD_BATCH)
        return spark.read.jdbc(url, table, properties=props)
    db = table_database(spark)
    return replace_table(trips, f"{db}.{table}")


def load_file(spark: SparkSession, path: str, table: str, schema: str | None = None) -> DataFrame:
    """Load one CSV or Parquet file (chosen by suffix) into ``table``."""
    return load_trips(spark, read_by_extension(spark, path, schema), table)


def rows_per_pickup_time(spark: SparkSession, table: str = TRIPS_TABLE) -> DataFrame:
    """Rows per exact pickup time of the loaded table, computed where it lives."""
    sql = (f"SELECT tpep_pickup_datetime, COUNT(*) AS row_cnt FROM {{t}} "
           f"GROUP BY tpep_pickup_datetime")
    url, props = _jdbc(spark)
    if url:
        return query_database(spark, url, sql.format(t=table), props)
    return spark.sql(sql.format(t=f"{table_database(spark)}.{table}"))


# ------------------------------------------------------------------ jobs

def load_trip_table_to_database_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips loaded into the relational table, read back."""
    return load_trips(spark, read_table(spark, data_dir, "yellow_trips"))


def yellow_trip_count_by_pickup_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per pickup time of the loaded yellow trip table."""
    load_trips(spark, read_table(spark, data_dir, "yellow_trips"))
    return rows_per_pickup_time(spark)


# ------------------------------------------------- reference SQL (DuckDB)

LOAD_TRIP_TABLE_TO_DATABASE_SQL = "SELECT * FROM yellow_trips"

YELLOW_TRIP_COUNT_BY_PICKUP_TIME_SQL = """
SELECT tpep_pickup_datetime, count(*) AS row_cnt FROM yellow_trips GROUP BY 1"""
