"""Column statistics: exact upper medians, approximate medians, profiles.

The exact median never gathers a column into one task.  Values are first
counted per distinct value (partial aggregation before the shuffle), the
(value, count) pairs are range-partitioned, and only one small row per
range bucket reaches the driver.  The rank is then resolved inside the one
bucket that holds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripworks.session import ensure_checkpoint_dir


def _long_values(df: DataFrame, columns: Sequence[str], drop_nan: bool) -> DataFrame:
    """(column_name, value double) for every non-missing cell of ``columns``."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns
    ])).alias("cell")
    long = df.select(cells).select("cell.*").where(F.col("value").isNotNull())
    if drop_nan:
        long = long.where(~F.isnan("value"))
    return long


def _column_list(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    rows = [(c, i) for i, c in enumerate(columns)]
    return df.sparkSession.createDataFrame(rows, "column_name string, ordinal int")


def upper_medians(df: DataFrame, columns: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Exact upper median and non-missing count of each column.

    The upper median is the element at 0-based position floor(n/2) of the
    n non-missing values (NULL and NaN are missing) sorted ascending,
    repeats included; it is never an average.  Returns one row per column:
    column_name, non_missing, upper_median (double, NULL when n is 0).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (_long_values(df, columns, drop_nan=True)
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    ranged = (counts.repartitionByRange(n_buckets, "column_name", "value")
                    .withColumn("bucket", F.spark_partition_id())
                    .checkpoint())
    stats = (ranged.groupBy("column_name", "bucket")
                   .agg(F.sum("n").alias("n"), F.min("value").alias("lo"))
                   .collect())
    by_column: dict[str, list] = {}
    for row in stats:
        by_column.setdefault(row.column_name, []).append(row)
    targets, totals = [], []
    for name, parts in by_column.items():
        parts.sort(key=lambda r: r.lo)
        total = sum(r.n for r in parts)
        totals.append((name, total))
        rank, seen = total // 2, 0
        for part in parts:
            if seen + part.n > rank:
                targets.append((name, part.bucket, rank - seen))
                break
            seen += part.n
    target_df = spark.createDataFrame(targets, "column_name string, bucket int, offset long")
    window = (Window.partitionBy("column_name").orderBy("value")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    picked = (ranged.join(F.broadcast(target_df), ["column_name", "bucket"])
                    .withColumn("upto", F.sum("n").over(window))
                    .where((F.col("upto") - F.col("n") <= F.col("offset")) & (F.col("offset") < F.col("upto")))
                    .select("column_name", F.col("value").alias("upper_median")))
    total_df = spark.createDataFrame(totals, "column_name string, non_missing long")
    return (_column_list(df, columns)
            .join(total_df, "column_name", "left")
            .join(picked, "column_name", "left")
            .orderBy("ordinal")
            .select("column_name",
                    F.coalesce(F.col("non_missing"), F.lit(0).cast("bigint")).alias("non_missing"),
                    "upper_median"))


def fill_with_upper_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NULL (and NaN in float columns) by each column's upper median.

    The medians are one number per column, so they travel to the plan as
    literals; a column without any value stays NULL.
    """
    medians = {r.column_name: r.upper_median for r in upper_medians(df, columns).collect()}
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c not in columns:
            out.append(F.col(c))
            continue
        missing = F.col(c).isNull()
        if types[c] in ("double", "float"):
            missing = missing | F.isnan(c)
        median = F.lit(medians.get(c)).cast(types[c])
        out.append(F.when(missing, median).otherwise(F.col(c)).alias(c))
    return df.select(*out)


def group_order_statistics(df: DataFrame, keys: Sequence[str], value: str, ranks: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact order statistics of ``value`` in every group, repeats included, NULL left out.

    ``ranks`` names each result column and its place as a fraction: (1, 2) is
    the element at 0-based position floor(n/2) of the n sorted values.  Returns
    one row per group: the keys, ``n`` and the named columns.

    A busy group is no task's alone: values are counted before the shuffle,
    ranges of one group's values go to different tasks, and each task gets the
    number of smaller values in the ranges before its own.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("__value")).agg(F.count(F.lit(1)).alias("__n"))
    ranged = (counts.repartitionByRange(parts, *keys, "__value")
                    .withColumn("__part", F.spark_partition_id()).checkpoint())
    sizes = ranged.groupBy(*keys, "__part").agg(F.sum("__n").alias("__size"))
    group = Window.partitionBy(*keys)
    sizes = sizes.select(*(F.col(k).alias(f"__{k}") for k in keys), F.col("__part").alias("__range"),
                         (F.sum("__size").over(group.orderBy("__part")) - F.col("__size")).alias("__before"),
                         F.sum("__size").over(group).alias("__total"))
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys] + [F.col("__part") == F.col("__range")]
    smaller = F.sum("__n").over(Window.partitionBy(*keys, "__part").orderBy("__value")) - F.col("__n") + F.col("__before")
    placed = ranged.join(sizes, same).withColumn("__smaller", smaller)

    def at(part: int, whole: int) -> Column:
        place = F.expr(f"__total * {part} div {whole}")
        return F.max(F.when((F.col("__smaller") <= place) & (place < F.col("__smaller") + F.col("__n")), F.col("__value")))

    return placed.groupBy(*keys).agg(F.max("__total").alias("n"), *(at(*rank).alias(name) for name, rank in ranks.items()))


def approx_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate median and exact non-NULL count of each column.

    One pass with a bounded-memory quantile sketch per column; the median
    is a value of the column whose rank is within n/accuracy of the middle.
    The sketch takes the lower of two middle values, so it gets the values
    negated to give the upper one.
    """
    aggs = []
    for c in columns:
        aggs.append(F.count(c).alias(f"n_{c}"))
        aggs.append((-F.percentile_approx(-F.col(c).cast("double"), 0.5, accuracy)).alias(f"m_{c}"))
    one = df.agg(*aggs)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("non_null"),
                 F.col(f"m_{c}").alias("approx_median"))
        for c in columns
    ])).alias("cell")
    return one.select(cells).select("cell.*")


def column_profile(df: DataFrame) -> DataFrame:
    """Name, type, 1-based position, row count and non-NULL count per column.

    One aggregation pass counts every column at once; NaN counts as a value.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count(F.col(f"`{f.name}`")).alias(f"__nn_{i}") for i, f in enumerate(df.schema.fields)]
    one = df.agg(*aggs)
    cells = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col("__rows").alias("row_count"), F.col(f"__nn_{i}").alias("non_null_count"))
        for i, f in enumerate(df.schema.fields)
    ])).alias("cell")
    return one.select(cells).select("cell.*")


def task_partition_sizes(df: DataFrame) -> DataFrame:
    """Rows in each execution partition of ``df`` (empty partitions omitted)."""
    return df.groupBy(F.spark_partition_id().alias("partition")).count()


def approx_distinct(df: DataFrame, column: str) -> DataFrame:
    """One-row frame with the estimated number of distinct non-NULL values.

    A theta sketch counts in one pass with bounded memory; it is exact until
    it holds 65,536 values.  The prefix keeps the empty string, which a
    sketch would ignore.
    """
    value = F.concat(F.lit("x"), F.col(column).cast("string"))
    return df.agg(F.theta_sketch_estimate(F.theta_sketch_agg(value, 16)).alias("approx_distinct"))
