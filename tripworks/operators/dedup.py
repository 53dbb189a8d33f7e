"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """One row per distinct ``keys``: the first under ``order``.

    The default order is every other column in declared order, ascending,
    NULLs last, which makes the survivor deterministic and collapses exact
    repeats.  NULL keys group together, as in GROUP BY.

    Spark limits each key's rows before the shuffle (``WindowGroupLimit``),
    so a key that holds a large share of the rows ships at most one row per
    map task.
    """
    order = list(order) if order is not None else [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]
    rank = "__first_per_key_rank"
    return (df.withColumn(rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
              .where(F.col(rank) == 1)
              .drop(rank))
