"""A fixed-size filter in front of joins that pick a few documents out of many.

Without it, such a join shuffles all texts as soon as the picked ids are too
many to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter (4 MB), and of each of its rows.
BITS = 1 << 25
ROW_BITS = 1 << 15


def sifted(documents: DataFrame, picked: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose ``doc_id`` may be in ``picked(doc_id)``.

    No picked row is lost, and about one in ``BITS / picked ids`` others stays,
    so an exact join has to follow.  The filter is broadcast; its size does not
    depend on either table.  Rows without an id may go.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(BITS))
    row, place = F.floor(slot / ROW_BITS).cast("int"), F.pmod(slot, F.lit(ROW_BITS))
    filled = picked.select(row.alias("sieve_row"), place.alias("place")).groupBy("sieve_row").agg(
        F.bitmap_construct_agg("place").alias("sieve_bits"))
    byte = F.expr("cast(conv(hex(substring(sieve_bits, cast(sieve_place div 8 as int) + 1, 1)), 16, 10) as int)")
    marked = documents.withColumns({"sieve_row": row, "sieve_place": place}).join(F.broadcast(filled), "sieve_row")
    held = F.floor(byte / F.pow(F.lit(2), F.pmod("sieve_place", F.lit(8)))) % 2 == 1
    return marked.where(held).select(*(F.col(f"`{x}`") for x in documents.columns))
