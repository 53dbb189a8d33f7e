"""Connected components of a link table, as Spark joins on written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripworks.llm.storage import written


def _mark(edges: DataFrame) -> tuple:
    """A fingerprint of an edge set."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())


def components(links: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for every node of ``links(u, v)``; ``root`` is the smallest node reachable.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The
    number of rounds grows with the logarithm of the longest chain, no step
    gathers the neighbours of a node in one place, and nothing but a count
    reaches the driver.  Links of a node with itself are kept as nodes of
    their own; rows with a NULL end are ignored.
    """
    links = links.select("u", "v").where("u IS NOT NULL AND v IS NOT NULL")
    edges = written(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    nodes = edges.select(F.col("u").alias("node")).union(edges.select("v")).distinct()
    edges = edges.where("u != v")
    mark = _mark(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(edges.distinct(), "large-star")
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(moved.union(least).distinct(), "small-star")
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
