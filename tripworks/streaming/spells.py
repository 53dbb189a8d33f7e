"""Busy spells: unbroken runs of pickups at a location, kept up to date over a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripworks.operators.dedup import first_per_key
from tripworks.sinks.keyed import KeyedTable

#: Minutes without a pickup that a spell can bridge.
LONGEST_PAUSE = 30


def busy_spells(trips: DataFrame, pause: int = LONGEST_PAUSE) -> DataFrame:
    """``zone, spell_start, spell_end, trips`` of every spell, from yellow trips.

    A pickup belongs to the spell of the one before it if it is at most
    ``pause`` minutes later.  Over a stream the spells are its state, without a
    limit of age: a late trip counts in its own time and may join two spells.
    """
    session = F.session_window("tpep_pickup_datetime", f"{pause} minutes 1 microsecond")  # its end is exclusive
    return (trips.groupBy(F.col("PULocationID").alias("zone"), session)
                 .agg(F.min("tpep_pickup_datetime").alias("spell_start"), F.max("tpep_pickup_datetime").alias("spell_end"),
                      F.count(F.lit(1)).alias("trips"))
                 .drop("session_window"))


def longest_spells(spells: DataFrame) -> DataFrame:
    """Each zone's spell with the most trips, the earliest one on a tie."""
    return first_per_key(spells, ["zone"], [F.desc("trips"), F.col("spell_start")])


def longest_spells_table(path: str) -> KeyedTable:
    """The table of :func:`keep_longest_spells` in folder ``path``; the latest batch has the current spell."""
    return KeyedTable(path, "zone int, spell_start timestamp_ntz, spell_end timestamp_ntz, trips bigint, batch bigint", ["zone"], ["batch"], buckets=1)


def keep_longest_spells(trips: DataFrame, table: KeyedTable, checkpoint: str, pause: int = LONGEST_PAUSE, once: bool = True) -> StreamingQuery:
    """Keep ``table`` at the longest spell of each zone while trips stream in.

    Spells and progress are saved together in ``checkpoint``, so a restarted
    stream counts no trip twice.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        table.apply(longest_spells(batch).withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id)

    writer = busy_spells(trips.where("PULocationID IS NOT NULL"), pause).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer).foreachBatch(sink).start()
