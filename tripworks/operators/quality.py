"""Data checks.  Each check returns its violating rows; an empty result passes.

``run_checks`` turns a set of checks into one status line per check and
raises :class:`DataQualityError` only for failed checks of severity
``error``; ``warn`` checks are reported and never stop a build.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



class DataQualityError(RuntimeError):
    """Raised when a check of severity ``error`` finds violations."""


def duplicate_values(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``column`` that occur on more than one row."""
    return (df.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) > 1))


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def values_not_accepted(df: DataFrame, column: str, accepted: Sequence) -> DataFrame:
    """Rows whose ``column`` is outside ``accepted``; NULL passes."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))


def orphan_references(child: DataFrame, key: str, fk_columns: Sequence[str],
                      parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL foreign keys with no parent row.

    One row per child row and foreign-key column: ``key``,
    ``location_column`` (the column name) and ``location_id`` (its value).
    Spark broadcasts the parent keys if they are few.
    """
    long = (child.select(key, *fk_columns)
                 .unpivot(key, list(fk_columns), "location_column", "location_id")
                 .where(F.col("location_id").isNotNull()))
    parents = parent.select(F.col(parent_key).alias("location_id")).distinct()
    return long.join(parents, "location_id", "left_anti").select(
        key, "location_column", F.col("location_id").cast("bigint").alias("location_id"))


@dataclass(frozen=True)
class Check:
    """One named check over one model."""

    name: str
    model: str
    severity: str
    failures: DataFrame


def run_checks(spark: SparkSession, checks: Sequence[Check], fail_on_error: bool = True) -> DataFrame:
    """One status line per check; raise if an ``error`` check failed.

    Each check is counted by its own aggregate; the results are stacked
    into a small frame of one row per check.
    """
    parts = [
        c.failures.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(c.name).alias("check_name"), F.lit(c.model).alias("model"),
            F.lit(c.severity).alias("severity"), F.col("failures"))
        for c in checks
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    report = report.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")))
    rows = report.collect()
    if fail_on_error:
        broken = [r.check_name for r in rows if r.severity == "error" and r.failures > 0]
        if broken:
            raise DataQualityError(f"error-severity checks failed: {broken}")
    return spark.createDataFrame(rows, report.schema)
