"""Readers for trip files by path: format by suffix and external CSV tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

#: File suffixes and the reader format they select.
SUFFIX_FORMATS = [(".csv.gz", "csv"), (".csv", "csv"), (".parquet", "parquet")]


def format_for(path: str) -> str:
    """Reader format chosen by the path's suffix; other suffixes raise ValueError."""
    lower = path.lower().rstrip("/")
    for suffix, fmt in SUFFIX_FORMATS:
        if lower.endswith(suffix):
            return fmt
    raise ValueError(f"unsupported file type: {path}")


def read_by_extension(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read one CSV (plain or gzip, with header) or Parquet file by its suffix."""
    fmt = format_for(path)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
        reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.load(path)


def external_csv_table(spark: SparkSession, name: str, locations: Sequence[str],
                       schema: str | None = None, options: dict | None = None) -> DataFrame:
    """Declare ``name`` over CSV files in place, copying nothing.

    One location becomes a catalog table ``USING csv``; several globs become
    a replaceable view over one multi-path scan.  ``options`` go to the CSV
    reader (for example ``timestampNTZFormat``); files have a header line.
    """
    opts = {"header": "true", **(options or {})}
    if len(locations) == 1 and schema:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        rendered = ", ".join(f"'{k}' '{v}'" for k, v in opts.items())
        spark.sql(f"CREATE TABLE {name} ({schema}) USING csv "
                  f"OPTIONS ({rendered}) LOCATION '{locations[0]}'")
        return spark.table(name)
    reader = spark.read.options(**opts)
    reader = reader.schema(schema) if schema else reader
    reader.csv(list(locations)).createOrReplaceTempView(name)
    return spark.table(name)
