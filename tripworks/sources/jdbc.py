"""Relational databases over JDBC: load a frame into a table, query it back.

Any JDBC URL works once its driver jar is on the classpath.  Writes
replace the target table (created from the frame's column types) and
insert rows in batches; reads can push a whole SQL query to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Rows per INSERT batch.
LOAD_BATCH = 100_000


def load_to_database(df: DataFrame, url: str, table: str, properties: dict | None = None,
                     batch_size: int = LOAD_BATCH, connections: int | None = None,
                     column_types: str | None = None) -> None:
    """Create or replace ``table`` from ``df``'s types, inserting in batches.

    No index column is written.  ``connections`` caps parallel writers
    (Spark coalesces to that many partitions) to protect the database;
    ``column_types`` overrides the database type of some columns
    (for example ``"store_and_fwd_flag CHAR(1)"``).
    """
    writer = (df.write.mode("overwrite").option("batchsize", batch_size)
                .option("truncate", "false"))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    if connections:
        writer = writer.option("numPartitions", connections)
    writer.jdbc(url, table, properties=properties or {})


def query_database(spark: SparkSession, url: str, query: str,
                   properties: dict | None = None) -> DataFrame:
    """Run ``query`` in the database and return its result."""
    return (spark.read.format("jdbc").option("url", url).option("query", query)
                 .options(**(properties or {})).load())


def read_table_parallel(spark: SparkSession, url: str, table: str, column: str, lower: int,
                        upper: int, partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a table with ``partitions`` range queries on a numeric column."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
