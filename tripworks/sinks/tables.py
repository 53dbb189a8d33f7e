"""Catalog tables: create-or-replace, date-partitioned and clustered layouts.

A written table is also how jobs cut lineage: downstream steps read the
stored files, so a lost executor never forces a recompute from raw input.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands between a table's name and the mark of one version.
VERSION = "__version_"


def new_version(df: DataFrame, name: str, partition_by: Sequence[str] = (),
                cluster_by: Sequence[str] = (), fmt: str = "parquet",
                bucket_by: Sequence[str] = (), buckets: int | None = None,
                options: dict | None = None) -> str:
    """Write ``df`` as a table of its own, ready to become the content of ``name``; return that table's name.

    ``partition_by`` gives one storage folder per value.  ``cluster_by``
    stores rows sorted by those columns inside each partition, so Parquet
    min/max statistics let filters on them skip row groups.  Rows are
    gathered by these columns before writing, in partitions of about
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``: small values share
    a task and a busy one is split over several.  ``bucket_by`` hash-buckets
    the table so joins and aggregations on those columns against another
    table with the same buckets need no shuffle.
    """
    version = f"{name}{VERSION}{uuid.uuid4().hex[:12]}"
    layout = [*partition_by, *cluster_by]
    out = df
    if layout:
        out = out.hint("rebalance", *layout).sortWithinPartitions(*layout)
    writer = out.write.format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        writer = writer.bucketBy(n, *bucket_by).sortBy(*bucket_by)
    writer.saveAsTable(version)
    return version


def publish_version(spark: SparkSession, name: str, version: str) -> DataFrame:
    """Make a written version the content of table ``name`` in one step, and return it."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {version}")
    return spark.table(version)


def replace_table(df: DataFrame, name: str, **layout) -> DataFrame:
    """Create or replace table ``name`` from ``df`` and return it read back; for ``layout`` see :func:`new_version`.

    Readers of ``name`` find the old content until the new one is complete.
    Frames that were read before stay readable, also ``df`` itself when it
    comes from the table: each version has its own folder, and ``name`` is a
    view of the current one.
    """
    return publish_version(df.sparkSession, name, new_version(df, name, **layout))


def old_versions(spark: SparkSession, name: str) -> list[str]:
    """Versions of table ``name`` that it no longer shows; drop them once no job reads them."""
    database, _, table = name.rpartition(".")
    shown = spark.sql(f"SHOW TABLES {f'IN {database}' if database else ''} LIKE '{table}{VERSION}*'")
    described = {x.col_name: x.data_type for x in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    return sorted(f"{x.namespace}.{x.tableName}" for x in shown.collect() if x.tableName not in described["View Text"])


def partition_row_counts(table: DataFrame, partition_column: str,
                         count_name: str = "total_rows") -> DataFrame:
    """Row count of each storage partition, largest first."""
    return (table.groupBy(partition_column).agg(F.count(F.lit(1)).alias(count_name))
                 .orderBy(F.col(count_name).desc()))


def materialize(df: DataFrame, name: str, as_table: bool = False) -> DataFrame:
    """Keep a model as a temporary view (recomputed on use) or as a table."""
    if as_table:
        return replace_table(df, name)
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
