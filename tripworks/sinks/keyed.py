"""A table with one current row per key, fed by the batches of a stream.

A batch adds its changes beside the base table; every few batches the changes
are merged into a new base.  A read takes the base and the changes after it,
so its cost follows the number of keys and not the length of the history.

The base is bucketed by key: a merge reads it in place and shuffles only the
changes.  Each base is a folder of its own, and a small pointer file, replaced
in one step, names the current one.  So a merge that fails changes nothing,
and a frame that was read before a merge stays readable.  A batch that a
restarted stream repeats gives the same table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripworks.operators.dedup import first_per_key
from tripworks.sinks.files import read_pointer, switch_pointer


@dataclass(frozen=True)
class KeyedTable:
    """The table in folder ``path``: of rows with equal ``keys`` the one with the greatest ``order`` is current.

    ``schema`` is the DDL of all columns.  Keys are never NULL.  The folder
    belongs to one stream and its checkpoint, since batches are told apart by
    their numbers.  Changes are merged once ``merge_after`` batches lie beside
    the base.
    """

    path: str
    schema: str
    keys: Sequence[str]
    order: Sequence[str]
    merge_after: int = 20
    buckets: int = 32

    def _state(self, spark: SparkSession) -> dict:
        found = read_pointer(spark, f"{self.path}/current")
        return json.loads(found) if found else {"upto": -1, "base": None}

    def _base(self, spark: SparkSession, folder: str) -> DataFrame:
        name = f"keyed_{folder}"
        keys = ", ".join(f"`{x}`" for x in self.keys)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({self.schema}) USING parquet "
                  f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION '{self.path}/base/{folder}'")
        return spark.table(name)

    def _start_changes(self, spark: SparkSession, upto: int) -> None:
        spark.createDataFrame([], self.schema).write.mode("ignore").parquet(f"{self.path}/changes/after={upto}/batch_id=-1")

    def _changes(self, spark: SparkSession, upto: int) -> DataFrame:
        rows = spark.read.schema(f"{self.schema}, batch_id bigint").parquet(f"{self.path}/changes/after={upto}")
        return self._latest(rows.drop("batch_id"))

    def create(self, spark: SparkSession) -> KeyedTable:
        """Make the table, without rows, unless it is there."""
        self._start_changes(spark, self._state(spark)["upto"])
        return self

    def _latest(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows, list(self.keys), [F.col(x).desc() for x in self.order])

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Bring the rows of one batch in, and merge if enough batches have come."""
        spark = rows.sparkSession
        state = self._state(spark)
        if batch_id <= state["upto"]:  # merged before the stream noted that the batch was done
            rows.write.format("noop").mode("overwrite").save()  # a stream with state has to run every batch
            return
        self._latest(rows).write.mode("overwrite").parquet(f"{self.path}/changes/after={state['upto']}/batch_id={batch_id}")
        if batch_id - state["upto"] >= self.merge_after:
            self.merge(spark, batch_id)

    def merge(self, spark: SparkSession, upto: int) -> None:
        """Write a new base of all batches up to ``upto``, the last one applied, and switch to it."""
        folder, rows = uuid.uuid4().hex, self.read(spark)
        if self._state(spark)["base"] is None:
            rows = rows.repartition(self.buckets, *self.keys)
        (rows.write.bucketBy(self.buckets, *self.keys).sortBy(*self.keys)
             .option("path", f"{self.path}/base/{folder}").saveAsTable(f"keyed_{folder}"))
        self._start_changes(spark, upto)
        switch_pointer(spark, f"{self.path}/current", json.dumps({"upto": upto, "base": folder}))

    def read(self, spark: SparkSession) -> DataFrame:
        """The current row of every key."""
        state = self._state(spark)
        changes = self._changes(spark, state["upto"])
        if state["base"] is None:
            return changes
        base = self._base(spark, state["base"])
        old, new = F.struct(*(F.col(f"old.{x}") for x in base.columns)), F.struct(*(F.col(f"new.{x}") for x in base.columns))
        match = [F.col(f"old.{x}") == F.col(f"new.{x}") for x in self.keys]
        place = lambda side: F.struct(*(F.col(f"{side}.{x}") for x in self.order))
        newer = F.col(f"old.{self.keys[0]}").isNull() | (F.col(f"new.{self.keys[0]}").isNotNull() & (place("new") >= place("old")))
        both = base.alias("old").join(changes.alias("new"), match, "full")
        return both.select(F.when(newer, new).otherwise(old).alias("row")).select("row.*")
