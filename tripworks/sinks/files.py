"""File writers: run-dated exports, date-partitioned Parquet, CSV, and pointer files."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_run_dated(df: DataFrame, root: str, run_date: dt.date,
                    column: str = "run_date") -> DataFrame:
    """Write the whole frame under ``root/<column>=<yyyy-MM-dd>``; read it back.

    Rows are not filtered by the date.  Dynamic partition overwrite replaces
    only this run's folder, so a rerun for the same date is idempotent and
    folders of other dates stay.
    """
    (df.withColumn(column, F.lit(run_date.strftime("%Y-%m-%d")).cast("date"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(column).parquet(root))
    return df.sparkSession.read.parquet(root).where(F.col(column) == F.lit(run_date))


def write_partitioned_by_date(df: DataFrame, path: str, date_column: str) -> None:
    """Parquet with one folder per date; rows are gathered by date first, so
    tasks write few files, and a busy date is split over several tasks."""
    (df.hint("rebalance", date_column).write.mode("overwrite")
       .partitionBy(date_column).parquet(path))


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row, one file per task."""
    df.write.mode("overwrite").option("header", True).csv(path)


def _storage(spark: SparkSession):
    """Hadoop's file classes, and a context for paths of any scheme."""
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    return fs, fs.FileContext.getFileContext(spark.sparkContext._jsc.hadoopConfiguration())


def switch_pointer(spark: SparkSession, path: str, text: str) -> None:
    """Make ``path`` a small file that holds ``text``; readers find either the old or the new text."""
    fs, context = _storage(spark)
    fresh = fs.Path(f"{path}.{uuid.uuid4().hex}")
    out = fresh.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(fresh)
    out.write(bytearray(text.encode()))
    out.close()
    rename = getattr(fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    context.rename(fresh, fs.Path(path), how)


def read_pointer(spark: SparkSession, path: str) -> str | None:
    """The text that :func:`switch_pointer` put there last, or None."""
    fs, context = _storage(spark)
    if not context.util().exists(fs.Path(path)):
        return None
    stream = context.open(fs.Path(path))
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
