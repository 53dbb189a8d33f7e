"""Mixing sources to target weights by Poisson replication.

A source that is to have the share w of the mix, but has the share s of the
collection, is repeated w / s times on average: every document draws its
number of copies from a Poisson distribution with that mean, by inverting it
at a hash of the document.  The draw needs no random state, so a lost task
repeats it exactly, and a document is dropped, kept or repeated whatever
else the collection holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripworks.llm.storage import written

#: Exponent that flattens the sources' own shares when no weights are given.
FLATTEN = 0.7
UNIT = float(1 << 52)
#: Copies of a document that a source is given at most, on average.
REPEATS = 100_000.0


def tempered_weights(sizes: DataFrame, exponent: float = FLATTEN) -> DataFrame:
    """Weights ``(source, weight)`` in proportion to ``size ** exponent``: small sources gain."""
    return sizes.select("source", F.pow(F.col("size").cast("double"), F.lit(exponent)).alias("weight"))


def poisson_table(rates: DataFrame) -> DataFrame:
    """``rates(source, rate)`` with ``steps``: the probabilities of at most 0, 1, 2, ... copies.

    Summed from logarithms, so large means do not underflow; it ends where
    the rest is under any draw.
    """
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 30).cast("int")
    terms = rates.where("rate > 0").select("source", "rate", F.explode(F.sequence(F.lit(0), last)).alias("k"))
    upto = Window.partitionBy("source").orderBy("k")
    log = F.col("k") * F.log("rate") - F.col("rate") - F.sum(F.log(F.greatest("k", F.lit(1)))).over(upto)
    steps = terms.withColumn("p", F.exp(log)).withColumn("p", F.sum("p").over(upto))
    listed = steps.groupBy("source").agg(F.transform(F.sort_array(F.collect_list(F.struct("k", "p"))), lambda x: x["p"]).alias("steps"))
    listed = listed.withColumnRenamed("source", "s")
    return rates.join(listed, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "rate", F.coalesce("steps", F.array(F.lit(1.0))).alias("steps"))


def mix(documents: DataFrame, weights: DataFrame | None = None, seed: int = 17, repeats: float = REPEATS) -> DataFrame:
    """Repeat or drop documents so that sources reach their weights, and shuffle them.

    ``weights(source, weight)`` need not sum to 1; sources missing there are
    left out, and without ``weights`` :func:`tempered_weights` decides.  Sizes
    count code points of ``text``, and the mix is about as large as the
    collection.  Returns the columns of ``documents`` with ``copy`` (1, 2,
    ...; replaces a column of that name), in random order over and within
    partitions.  A NULL source is a source of its own, NULL texts have size 0
    and go by their source's rate; a source without any text is kept as it
    is.  Repeated rows draw alike.  A source too small to reach its weight with
    ``repeats`` copies of each document gets that many and stays below it.
    """
    source = F.col("source")
    sizes = written(documents.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size")), "source-sizes")
    wanted = (weights if weights is not None else tempered_weights(sizes)).select(
        F.col("source").alias("s"), F.greatest(F.col("weight"), F.lit(0.0)).alias("weight"))
    joined = sizes.join(wanted, source.eqNullSafe(F.col("s")), "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    sums = joined.where("size > 0").agg(F.sum("size").alias("all"), F.sum("weight").alias("weights")).first()
    share = F.lit((sums["all"] or 0) / (sums["weights"] or 1))
    rates = joined.select("source", F.when(F.col("size") > 0, F.least(F.col("weight") * share / F.col("size"), F.lit(float(repeats)))).otherwise(1.0).alias("rate"))
    table = written(poisson_table(rates), "poisson")
    doc = documents.drop("copy").select(F.struct("*").alias("doc"))  # apart from the columns added here
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text"), F.lit(1 << 52)) / UNIT
    return (
        doc.withColumn("draw", draw).join(table, F.col("doc.source").eqNullSafe(F.col("source")))
        .select("doc", F.size(F.filter("steps", lambda p: p <= F.col("draw"))).alias("copies")).where("copies > 0")
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("place", F.xxhash64(F.lit(seed + 1), "doc.doc_id", "doc.text", "copy"))
        .repartition("place").sortWithinPartitions("place")
        .select("doc.*", "copy")
    )
