"""Documents that share most of their word n-grams: a T-occurrence search over inverted lists.

Every n-gram has an inverted list of the sets that hold it.  A set that is
to overlap another in at least T n-grams shares one of its ``size - T + 1``
rarest with it, so only these short lists are merged; the long ones are
probed afterwards, by binary search in the candidate's sorted n-grams.

The work is arranged so that it follows the number of documents that have a
near copy, not the size of the corpus or of a group of copies:

1. Equal sets count as one from the start.
2. Of each set about ``SKETCH`` n-grams, those with the smallest hashes, are
   counted over the corpus.  A set of which less than a third recurs in other
   sets has no partner: at least four fifths of a partner's n-grams would,
   and so few of them fall into the sketch with a probability under 1e-9.
   Small sets are counted whole and exactly.
3. The others are read again; their n-grams are ordered by rarity.
4. Each set is first compared with one partner, the set that heads most of
   its short lists.  That ties most of a family together, of whatever size,
   in as many comparisons as it has members.
5. Where a short list still holds several components, the sets outside the
   largest one are searched for among all, so no link between components is
   lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripworks.llm.blocks import LOWER, Spans, Words, lists, signed, text_blocks, text_bytes
from tripworks.llm.components import components
from tripworks.llm.sieve import sifted
from tripworks.llm.storage import written
from tripworks.session import ship_package

#: Words of an n-gram, and the least Jaccard similarity of a link in percent.
WORDS = 5
PERCENT = 80
SKETCH = 48
#: Sets that one task indexes, and searches for, at a time.
POOL = 2000


def shingle_sets(block: pa.RecordBatch, words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of every row.

    A row with fewer words has its whole sequence as the only n-gram; one
    without words has none.
    """
    raw, offsets = text_bytes(block.column("text"))
    found = Words(LOWER[raw], offsets)
    spans = Spans(found.hashes)
    begins = np.arange(max(0, len(found) - words + 1))
    grams = spans.of(begins, begins + words)
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if b - a >= words:
            yield np.unique(grams[a: b - words + 1])
        elif b > a:
            yield spans.of(np.array([a]), np.array([b]))
        else:
            yield grams[:0]


def set_key(grams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _rows(ids: pa.Array, sets: list[np.ndarray], kept: list[np.ndarray]) -> pa.RecordBatch:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in kept])])
    flat = np.concatenate(kept) if kept else np.zeros(0, dtype=np.uint64)
    return pa.RecordBatch.from_arrays([
        ids, pa.array([set_key(x) if len(x) else None for x in sets], pa.int64()),
        pa.array([len(x) for x in sets], pa.int64()), lists(signed(flat), offsets),
    ], ["doc_id", "set_key", "n_shingles", "grams"])


SETS = "doc_id bigint, set_key bigint, n_shingles bigint, grams array<bigint>"


def sketched(documents: DataFrame, words: int = WORDS, sketch: int = SKETCH) -> DataFrame:
    """Per document its set's key and size, and the n-grams with the smallest hashes."""
    def run(batches):
        for batch in batches:
            for block in text_blocks(batch):
                sets = list(shingle_sets(block, words))
                limits = [min(1.0, sketch / max(1, len(x))) * 2.0 ** 64 for x in sets]
                kept = [x if len(x) <= sketch else x[: np.searchsorted(x, np.uint64(y))] for x, y in zip(sets, limits, strict=True)]
                yield _rows(block.column("doc_id"), sets, kept)

    ship_package(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, SETS)


def full_sets(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """Per document its set's key, size and all n-grams, sorted."""
    def run(batches):
        for batch in batches:
            for block in text_blocks(batch):
                sets = list(shingle_sets(block, words))
                yield _rows(block.column("doc_id"), sets, sets)

    ship_package(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, SETS)


def recurring(sketches: DataFrame, percent: int = PERCENT, sketch: int = SKETCH) -> DataFrame:
    """One document for each distinct set that may have a partner: ``(set_key, doc_id)``."""
    exact = sketch * percent // 100  # partners of sets up to this size are in the sketches whole
    need = F.when(F.col("n_shingles") <= exact, F.ceil(F.col("n_shingles") * percent / 100)).otherwise(F.ceil(F.size("grams") / 3))
    grams = sketches.select("set_key", "doc_id", need.cast("int").alias("need"), F.explode("grams").alias("gram"))
    shared = grams.groupBy("gram").agg(F.min("set_key").alias("a"), F.max("set_key").alias("b")).where("a < b")
    found = grams.join(shared.select("gram"), "gram").groupBy("set_key", "doc_id", "need").count().where("count >= need")
    return found.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))


def short_lists(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The inverted lists worth merging: ``(gram, set_key, alone)``, each set under its rarest n-grams only.

    ``alone`` is the share of n-grams that no other set holds; it is least
    for the text that others were copied from.

    ``sets`` has one row ``(set_key, n_shingles, grams)`` per distinct set.
    Those n-grams come first in the order and need no list.
    """
    grams = sets.select("set_key", F.col("n_shingles").cast("int").alias("n"), F.explode("grams").alias("gram"))
    lengths = grams.groupBy("gram").agg(F.count("*").cast("int").alias("length")).where("length > 1")
    rare = F.expr(f"n - int(ceil(n * {percent} / 100)) + 1 - (n - size(found))")
    return (
        grams.join(lengths, "gram").groupBy("set_key", "n")
        .agg(F.sort_array(F.collect_list(F.struct("length", "gram"))).alias("found"))
        .select("set_key", F.expr("1 - size(found) / n").alias("alone"), F.explode(F.slice("found", 1, F.greatest(F.lit(0), rare))).alias("x"))
        .select("x.gram", "set_key", "alone")
    )


def overlapping(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Those of ``pairs(u, v)`` whose sets reach the similarity."""
    def run(batches):
        for batch in batches:
            kept = []
            for i, (a, b) in enumerate(zip(batch.column("a"), batch.column("b"), strict=True)):
                a, b = (x.values.to_numpy(zero_copy_only=False).view(np.uint64) for x in (a, b))
                if len(a) > len(b):
                    a, b = b, a
                at = np.searchsorted(b, a)
                same = int(np.count_nonzero(b[np.minimum(at, len(b) - 1)] == a))
                if 100 * same >= percent * (len(a) + len(b) - same):
                    kept.append(i)
            yield batch.select(["u", "v"]).take(pa.array(kept, pa.int64()))

    left = sets.select(F.col("set_key").alias("u"), F.col("grams").alias("a"))
    right = sets.select(F.col("set_key").alias("v"), F.col("grams").alias("b"))
    return pairs.join(left, "u").join(right, "v").select("u", "v", "a", "b").mapInArrow(run, "u bigint, v bigint")


def t_occurrence(grams: np.ndarray, index: Index, percent: int) -> np.ndarray:
    """The sets of ``index`` that overlap ``grams`` enough.

    Divides the inverted lists of ``grams``: the short ones are merged into
    counts, the few longest are skipped and only probed, by binary search,
    for the sets that could still reach the overlap.
    """
    begin = np.searchsorted(index.grams, grams, side="left")
    length = np.searchsorted(index.grams, grams, side="right") - begin
    least = -(-len(grams) * percent // 100)
    order = np.argsort(length)
    skipped = int(least / (np.log2(length.max(initial=1) + 1) + 1))
    short, long = order[: len(order) - skipped], grams[order[len(order) - skipped:]]
    owners = [index.owners[a: a + n] for a, n in zip(begin[short].tolist(), length[short].tolist(), strict=True) if n]
    merged = np.bincount(np.concatenate(owners), minlength=len(index.sets)) if owners else np.zeros(len(index.sets), dtype=np.int64)
    found = []
    for i in np.flatnonzero(merged >= max(1, least - skipped)).tolist():
        other = index.sets[i]
        at = np.minimum(np.searchsorted(other, long), len(other) - 1)
        same = merged[i] + np.count_nonzero(other[at] == long)
        if 100 * same >= percent * (len(grams) + len(other) - same):
            found.append(i)
    return np.array(found, dtype=np.int64)


class Index:
    """Inverted lists of a few thousand sets: ``owners`` in order of ``grams``."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        grams = np.concatenate(sets)
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        self.owners = np.repeat(np.arange(len(sets)), [len(x) for x in sets])[order]


def search_pool(rows: pa.Table, percent: int) -> pa.Table:
    """Links from the pool's queries to its indexed sets, one for each other component."""
    rows = rows.combine_chunks()
    sets = [x.values.to_numpy(zero_copy_only=False).view(np.uint64) for x in rows.column("grams")]
    keys, roots = rows.column("set_key").to_numpy(), rows.column("root").to_numpy()
    asked = rows.column("asked").to_numpy(zero_copy_only=False)
    held, links = np.flatnonzero(~asked), []
    if len(held):
        index = Index([sets[i] for i in held])
        for i in np.flatnonzero(asked).tolist():
            near = held[t_occurrence(sets[i], index, percent)]
            other = {int(roots[j]): int(keys[j]) for j in near.tolist() if roots[j] != roots[i]}
            links += [(int(keys[i]), key) for key in other.values()]
    return pa.table({"u": pa.array([x[0] for x in links], pa.int64()), "v": pa.array([x[1] for x in links], pa.int64())})


def searched(postings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All links between different components that share a short list, given ``postings(gram, set_key, root)``.

    Each short list with several components belongs to the pool of its
    largest one.  In a pool, the sets of other components are searched for
    among all sets.  Both sides are dealt out in parts of about ``POOL``, so
    a task holds two parts however large the pool is.
    """
    parts = postings.groupBy("gram", "root").count().groupBy("gram").agg(
        F.count("*").alias("parts"), F.max_by("root", F.struct("count", "root")).alias("pool"))
    members = written(
        postings.join(parts.where("parts > 1").select("gram", "pool"), "gram").select("pool", "set_key", "root").distinct(), "pools")
    sizes = members.groupBy("pool").agg(
        F.ceil(F.count("*") / POOL).cast("int").alias("held"), F.ceil(F.count_if(F.expr("root != pool")) / POOL).cast("int").alias("asking"))
    dealt = members.join(sizes, "pool").join(sets.select("set_key", "grams"), "set_key")
    part = F.xxhash64("set_key")
    held = dealt.select("pool", "set_key", "root", "grams", F.lit(False).alias("asked"),
                        F.pmod(part, "held").cast("int").alias("i"), F.explode(F.expr("sequence(0, asking - 1)")).alias("j"))
    asking = dealt.where("root != pool").select("pool", "set_key", "root", "grams", F.lit(True).alias("asked"),
                                                F.explode(F.expr("sequence(0, held - 1)")).alias("i"), F.pmod(part, "asking").cast("int").alias("j"))
    return held.union(asking).groupBy("pool", "i", "j").applyInArrow(lambda rows: search_pool(rows, percent), "u bigint, v bigint")


def linked_sets(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Components ``(node, root)`` of the distinct ``sets``; sets without a partner may be absent."""
    postings = written(short_lists(sets, percent), "short-lists")
    heads = postings.groupBy("gram").agg(F.min_by("set_key", F.struct("alone", "set_key")).alias("head"))
    first = (
        postings.join(heads, "gram").where("set_key != head").groupBy("set_key", "head").count()
        .groupBy("set_key").agg(F.max_by("head", F.struct("count", "head")).alias("head"))
        .select(F.col("set_key").alias("u"), F.col("head").alias("v"))
    )
    links = written(overlapping(first, sets, percent), "first-links")
    tied = components(links)
    rooted = postings.join(tied, postings.set_key == tied.node, "left").select("gram", "set_key", F.coalesce("root", "set_key").alias("root"))
    return components(links.union(written(searched(rooted, sets, percent), "more-links")))


def near_copies(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group ``documents(doc_id, text)`` by links between sets of word n-grams.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  Two
    documents link when the Jaccard similarity of their sets reaches
    ``percent``.  Returns one row per input row: ``doc_id``, ``n_shingles``
    (size of the set) and ``component_id``, the smallest ``doc_id`` reachable
    over links, itself included.  Texts that are NULL or without words have
    an empty set and link with nothing.  Repeated rows and equal texts share
    a component; rows without ``doc_id`` link only with equal sets, and
    their component is NULL when no member has an id.  Other columns are ignored.
    """
    sketches = written(sketched(documents, words), "sketches")
    chosen = written(recurring(sketches, percent), "recurring")
    ids = chosen.select("doc_id").distinct()
    again = sifted(documents.select("doc_id", "text"), ids).join(ids, "doc_id")
    sets = written(
        full_sets(again, words).join(chosen.select("set_key", "doc_id"), ["set_key", "doc_id"])
        .dropDuplicates(["set_key"]).select("set_key", "n_shingles", "grams"), "sets")
    roots = linked_sets(sets, percent)
    rows = sketches.select("doc_id", "n_shingles", "set_key")
    least = rows.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("least"))
    keyed = least.join(roots, least.set_key == roots.node, "left").select(
        "set_key", "least", F.coalesce("root", "set_key").alias("root"))
    tops = keyed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = keyed.join(tops, "root").select("set_key", "component_id")
    return rows.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
