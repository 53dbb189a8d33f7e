"""A trie of conversations: what they share from their first turn on.

Every distinct sequence of first turns is a node.  Its name is a hash of the
turns, so equal beginnings meet by name and no conversation is ever compared
with another.

Totals over subtrees come from cutting at half depth, again and again.  A trie
of height 2h is an upper trie of height h whose lowest prefixes carry lower
tries of height h.  All of them, in every part of the collection, are built in
the same job; then the totals of the lower tries are grafted on the upper ones.
The height doubles each time, so even very long conversations need few jobs.
Only shared prefixes take part: below them every conversation is a single line.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripworks.llm.blocks import BASE
from tripworks.llm.storage import written
from tripworks.session import ship_package

#: Conversations whose ids share the quotient by this are listed together before they are hashed.
CHUNK = 4096
NAME = ["a", "b"]
TRIE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string")
PREFIXES = "conv_id bigint, depth bigint, a bigint, b bigint, parent_a bigint, parent_b bigint, size bigint, part int"


def _powers(n: int) -> np.ndarray:
    powers = np.full(n, BASE, dtype=np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


def _number(batches):
    """Depth and prefix name of sorted turns, counted from the first turn of the conversation in this partition.

    A name is the sum of the turns' hashes times powers of an odd number,
    modulo 2**64, taken twice with different hashes.
    """
    last, depth, sums = None, 0, [np.uint64(0)] * 2
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        conv = batch.column("conv_id").to_numpy(zero_copy_only=False)
        first = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
        group = np.repeat(np.arange(len(first)), np.diff(np.append(first, n)))
        powers = _powers(n + 1)
        back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, inverse, dtype=np.uint64)]))
        at = np.arange(n) - first[group] + 1
        goes_on = conv[0] == last
        shift = np.uint64(pow(int(BASE), depth, 1 << 64))
        out, ends = [], []
        for key, before in zip(("k1", "k2"), sums):
            keys = batch.column(key).to_numpy(zero_copy_only=False).view(np.uint64)
            total = np.concatenate([[np.uint64(0)], np.cumsum(keys * powers[:n])])
            name = (total[1:] - total[first][group]) * back[first][group]
            above = (total[:-1] - total[first][group]) * back[first][group]
            if goes_on:
                own = group == 0
                name[own], above[own] = name[own] * shift + before, above[own] * shift + before
            out += [name, above]
            ends.append(name[-1])
        if goes_on:
            at[group == 0] += depth
        last, depth, sums = conv[-1], int(at[-1]), ends
        columns = [conv, at, out[0].view(np.int64), out[2].view(np.int64), out[1].view(np.int64), out[3].view(np.int64)]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), batch.column("size"), batch.column("part")],
                                         names=["conv_id", "depth", "a", "b", "parent_a", "parent_b", "size", "part"])


def prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, a, b, parent_a, parent_b, size``: every first part of every conversation by name.

    Turns are dealt out in order of conversation and turn, so a very long
    conversation is spread over many tasks.  Where one goes on in another
    partition, that partition's rows get the depth and name reached before it.
    """
    spark = turns.sparkSession
    ship_package(spark)
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    light = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"), "turn", F.xxhash64(role, text).alias("k1"), F.xxhash64(text, F.lit("text"), role).alias("k2"),
        F.octet_length(text).cast("bigint").alias("size"))
    order = ["conv_id", "turn", "k1", "k2"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = light.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    local = written(dealt.mapInArrow(_number, PREFIXES), "prefixes")
    tails = local.groupBy("part").agg(F.max(F.struct("conv_id", "depth", "a", "b")).alias("x")).select("part", "x.*").collect()
    reached, carried = None, {}  # one row for each partition
    for x in sorted(tails):
        if reached and reached[0] == x.conv_id:
            carried[x.part] = reached
            depth, a, b = reached[1:]
            shift = pow(int(BASE), depth, 1 << 64)
            reached = (x.conv_id, depth + x.depth, (a + shift * x.a) % (1 << 64), (b + shift * x.b) % (1 << 64))
        else:
            if reached:
                carried[x.part] = reached
            reached = (x.conv_id, x.depth, x.a % (1 << 64), x.b % (1 << 64))

    def go_on(batches):
        for batch in batches:
            columns = {x: batch.column(x).to_numpy(zero_copy_only=False).copy() for x in batch.schema.names}
            for part in np.unique(columns["part"]).tolist():
                if part not in carried:
                    continue
                conv, depth, *names = carried[part]
                rows = np.flatnonzero((columns["part"] == part) & (columns["conv_id"] == conv))
                shift = np.uint64(pow(int(BASE), depth, 1 << 64))
                for x, name in zip(("a", "b", "parent_a", "parent_b"), names * 2):
                    columns[x][rows] = (columns[x][rows].view(np.uint64) * shift + np.uint64(name)).view(np.int64)
                columns["depth"][rows] += depth
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns.values()], schema=batch.schema)

    return local.mapInArrow(go_on, PREFIXES).drop("part") if carried else local.drop("part")


def _digests(ends: DataFrame) -> DataFrame:
    """``a, b, ends_sha256`` of the conversations that end at each node.

    Ids are first joined in chunks of neighbouring ids; the chunks of a node
    then pass through one hash in order, without being held together.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    chunks = ends.groupBy(*NAME, F.floor(F.col("conv_id") / CHUNK).alias("chunk")).agg(ids.alias("ids"))

    def digest(batches):
        node, hashed = None, None
        for batch in batches:
            out = []
            for a, b, ids in zip(*(batch.column(x).to_pylist() for x in ("a", "b", "ids"))):
                if (a, b) == node:
                    hashed.update(b",")
                else:
                    if node:
                        out.append((*node, hashed.hexdigest()))
                    node, hashed = (a, b), hashlib.sha256()
                hashed.update(ids.encode())
            yield rows(out)
        if node:
            yield rows([(*node, hashed.hexdigest())])

    def rows(found):
        a, b, text = zip(*found) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(text, pa.string())], names=[*NAME, "ends_sha256"])

    return (chunks.repartition(*NAME).sortWithinPartitions(*NAME, "chunk").select(*NAME, "ids")
            .mapInArrow(digest, "a bigint, b bigint, ends_sha256 string"))


def _subtree_totals(shared: DataFrame, height: int) -> DataFrame:
    """``a, b, leaves, saved`` summed over the part of each subtree that is in ``shared``.

    ``shared`` has the same columns and ``up_a, up_b``, the name of the parent
    (NULL at the top).  After each step totals reach twice as deep, and ``up``
    names the prefix that is as far above.
    """
    reach, tries = 1, shared
    while reach < height:
        lower = tries.where("up_a IS NOT NULL").groupBy("up_a", "up_b").agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        lower = lower.toDF("a", "b", "more_leaves", "more_saved")
        upper = tries.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("up_a").alias("top_a"), F.col("up_b").alias("top_b"))
        grafted = tries.join(lower, NAME, "left").join(upper, ["up_a", "up_b"], "left")
        tries = written(grafted.select(
            *NAME, (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"), F.col("top_a").alias("up_a"), F.col("top_b").alias("up_b")), "tries")
        reach *= 2
    return tries.drop("up_a", "up_b")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns in ``turns(conv_id, turn, role, text)``.

    Turns are taken in ascending order, NULL first; turns with equal numbers
    follow each other in an order that their role and text fix.  NULL roles and
    texts count as empty.  Turns without a ``conv_id`` are left out.
    ``conversations(conv_id)`` may name conversations without any turn.

    A node goes by its smallest member: ``conv_id, depth, parent_conv_id,
    n_convs`` (conversations that begin so), ``n_children, n_leaves`` (ends in
    its subtree), ``saved_tokens`` (bytes of text that conversations below it
    repeat, and that a shared cache would save) and ``ends_sha256`` (of the
    sorted ids of conversations that end there).  The root has depth 0.
    Without conversations there is no row.
    """
    spark = turns.sparkSession
    rows = written(prefixes(turns), "conversation-prefixes")
    ends = rows.groupBy("conv_id").agg(F.max(F.struct("depth", *NAME)).alias("x")).select("conv_id", "x.a", "x.b")
    if conversations is not None:
        every = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint")).distinct()
        ends = every.join(ends, "conv_id", "full")
    ends = written(ends, "conversation-ends")
    whole = ends.agg(F.count("*").alias("n"), F.min("conv_id").alias("first_id")).first()
    if not whole.n:
        return spark.createDataFrame([], TRIE)

    nodes = written(rows.groupBy("depth", *NAME, "parent_a", "parent_b", "size").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "trie-nodes")
    children = nodes.where("depth > 1").groupBy("parent_a", "parent_b").agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single")).toDF(*NAME, "n_children", "single")
    below_root = F.col("depth") == 1
    shared = written(nodes.where("n_convs > 1").join(children, NAME, "left").select(
        "depth", *NAME, "conv_id", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(F.col("single")).alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
        F.when(~below_root, F.col("parent_a")).alias("up_a"), F.when(~below_root, F.col("parent_b")).alias("up_b")), "shared-prefixes")
    height = shared.agg(F.max("depth")).first()[0] or 0
    totals = shared.select("conv_id", "n_children", *NAME).join(_subtree_totals(shared.drop("depth", "conv_id", "n_children"), height), NAME)
    totals = written(totals, "shared-totals")

    above = totals.select(F.col("conv_id").alias("parent"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"))
    found = (nodes.join(totals.drop("conv_id"), NAME, "left").join(above, ["parent_a", "parent_b"], "left")
             .join(_digests(ends.where("a IS NOT NULL")), NAME, "left"))
    ended = F.col("ends_sha256").isNotNull()
    columns = {
        "conv_id": F.col("conv_id"), "depth": F.col("depth"),
        "parent_conv_id": F.when(below_root, F.lit(whole.first_id)).otherwise(F.coalesce("parent", "conv_id")), "n_convs": F.col("n_convs"),
        # the prefix of a single conversation goes on unless the conversation ends there
        "n_children": F.coalesce("n_children", F.when(ended, 0).otherwise(1)),
        "n_leaves": F.coalesce("leaves", F.lit(1)), "saved_tokens": F.coalesce("saved", F.lit(0)),
    }
    found = found.select(*(x.cast("bigint").alias(name) for name, x in columns.items()), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    top = found.where("depth = 1").agg(F.count("*").alias("n"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")).first()
    turnless = _digests(ends.where("a IS NULL").select("conv_id", *(F.lit(0).cast("bigint").alias(x) for x in NAME))).first()
    root = (whole.first_id, 0, None, whole.n, top.n, top.leaves or 1, top.saved or 0, turnless.ends_sha256 if turnless else hashlib.sha256().hexdigest())
    return found.unionByName(spark.createDataFrame([root], TRIE))
