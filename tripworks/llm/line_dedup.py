"""Removal of lines that an earlier line resembles: an exact set-similarity join.

A line is the set of its words, ordered by rarity.  Two similar lines have
most words in common, so some words that are neighbours in one order are
neighbours in the other, and one such pair is among the first few of each (the
prefix).  Lines that meet in a pair are compared if their sizes and sketches
still allow the similarity, and verified by Jaccard.

Pairs take a longer prefix than single words would, but hardly any two
unrelated lines meet in one.  Lines go by tags there, which hold their size and
a small sketch, so that of the few lines that most pairs have, only those that
may be similar go on: what follows grows with the number of similar lines.

* Equal lines count once, with their first place in the collection.
* Rarity comes from a table of fixed size: words are counted by hash slot over
  all lines.  Any order that all lines share gives exact results; this one
  puts the words that crowd a collection last.
* Near copies meet in many pairs.  The lines of a pair are grouped under one of
  them, its leader, and as near copies have few leaders, each line is in few
  groups.
* A line can only be removed by an earlier one, and one is enough.  Each is first
  compared with the earliest of its groups; most copies end there.  For those
  that are left, the search ends at the first line that they resemble.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks.llm.blocks import BASE, LOWER, Words, lists, mixed, signed, text_blocks, text_bytes
from tripworks.llm.sieve import sifted
from tripworks.llm.storage import written
from tripworks.session import ship_package

PERCENT = 80
SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
REST = np.uint64(64 - SLOT_BITS)
#: Pairs that a task takes in at a time.
CHUNK = 1 << 21
#: Lines of a pair that are compared with each other at once, by their tags.
FEW = 32


def lines_of(block: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of a block with lines as rows; the document and number of every line."""
    raw, offsets = text_bytes(block.column("text"))
    breaks = np.flatnonzero(raw == 0x0A) + 1
    bounds = np.union1d(breaks, offsets)
    words = Words(LOWER[raw], bounds)
    document = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    return words, document, np.arange(len(document)) - np.searchsorted(document, document)


def word_slots(documents: DataFrame) -> np.ndarray:
    """How many words of all lines fall in each of SLOTS slots: one number a slot, whatever the collection's size."""
    def run(batches):
        counts = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch):
                words = Words(LOWER[(raw := text_bytes(block.column("text")))[0]], raw[1])
                counts += np.bincount((words.hashes >> REST).astype(np.int64), minlength=SLOTS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], ["slot", "n"])

    out = np.zeros(SLOTS, dtype=np.int64)
    found = documents.select("text").mapInArrow(run, "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    out[found.slot] = found.n
    return out


def line_words(words: Words, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lines that have words, their distinct words from rare to common, and where each line's begin.

    A word is the rank of its slot followed by the rest of its hash, so
    sorted words are in order of rarity and stay one to one.
    """
    row = words.rows()
    slot, rest = (words.hashes >> REST).astype(np.int64), words.hashes & ((np.uint64(1) << REST) - np.uint64(1))
    ranked = (rarity[slot] << REST) | rest
    order = np.lexsort((ranked, row))
    row, ranked = row[order], ranked[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (ranked[1:] != ranked[:-1])
    row, ranked = row[new], ranked[new]
    full, first = np.unique(row, return_index=True)
    return full, ranked, np.append(first, len(row))


def set_keys(ranked: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of every line's set of words."""
    sums = np.zeros(len(ranked) + 1, dtype=np.uint64)
    np.cumsum(mixed(ranked), out=sums[1:])
    return mixed(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def set_sketches(ranked: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A sketch of every line's set: a bit tells whether an odd number of words fall on it.

    So two sets differ in at least as many words as their sketches in bits.
    """
    bits = np.uint64(1) << (mixed(ranked) >> np.uint64(58))
    return np.bitwise_xor.reduceat(bits, bounds[:-1]) if len(bounds) > 1 else bits


def set_tags(keys: np.ndarray, sizes: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """Half a sketch, 24 bits of the key and the size, up to 255, of every set in 64 bits.

    Two different sets with one tag are never compared.  Similar sets have one
    with a probability under 2e-9: their sketches have to agree too.
    """
    half = (sketches ^ (sketches << np.uint64(32))) >> np.uint64(32) << np.uint64(32)
    return half | (keys & np.uint64(0xFFFFFF00)) | np.minimum(sizes, 255).astype(np.uint64)


def may_resemble(tags: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sizes and sketches in two tags allow the similarity."""
    n, m = (tags & 255), (others & 255)
    apart = np.bitwise_count((tags ^ others).view(np.uint64) >> np.uint64(32)).astype(np.int64)
    near = (100 * np.minimum(n, m) >= percent * np.maximum(n, m)) & ((100 + percent) * apart <= (100 - percent) * (n + m))
    return near | (np.maximum(n, m) == 255)


def line_sets(documents: DataFrame, rarity: np.ndarray) -> DataFrame:
    """Every line with words: its place, and the key, tag, size and sketch of its set."""
    def run(batches):
        for batch in batches:
            for block in text_blocks(batch):
                words, document, number = lines_of(block)
                full, ranked, bounds = line_words(words, rarity)
                keys, size, sketch = set_keys(ranked, bounds), np.diff(bounds), set_sketches(ranked, bounds)
                yield pa.RecordBatch.from_arrays([
                    *(block.column(x).take(pa.array(document[full])) for x in ("doc_id", "part")), pa.array(number[full].astype(np.int32)),
                    pa.array(signed(keys)), pa.array(signed(set_tags(keys, size, sketch))), pa.array(size.astype(np.int32)),
                    pa.array(signed(sketch))], ["doc_id", "part", "line", "key", "tag", "n", "sketch"])

    return documents.mapInArrow(run, "doc_id bigint, part bigint, line int, key bigint, tag bigint, n int, sketch bigint")


def prefix_pairs(documents: DataFrame, rarity: np.ndarray, percent: int, buckets: int) -> DataFrame:
    """The pairs of every line that a similar one must meet, with the line's tag, in lists by bucket (a power of two).

    Of the c words that lines of n and m words share, c - 1 follow one another;
    each of the n - c and m - c others parts two of them at most.  So 3c - n - m - 1
    pairs are common, which is (2 * percent - 100) percent of n, less one, or more.
    The nearest other set of n words has one word more; where even that is too
    far, only equal sets match and the prefix is empty.
    """
    def run(batches):
        for batch in batches:
            for block in text_blocks(batch):
                _, ranked, bounds = line_words(lines_of(block)[0], rarity)
                size = np.diff(bounds)
                tags, first = np.unique(set_tags(set_keys(ranked, bounds), size, set_sketches(ranked, bounds)), return_index=True)
                kept = np.minimum(size - 1, size - -(-size * (2 * percent - 100) // 100) + 1)
                kept[(size < 3) | (100 * size < percent * (size + 1))] = 0
                kept, begin = kept[first], bounds[:-1][first]
                upto = np.concatenate([[0], np.cumsum(kept)])
                pairs = mixed(mixed(ranked[:-1]) * BASE + ranked[1:])[np.repeat(begin - upto[:-1], kept) + np.arange(upto[-1])]
                bucket = (pairs >> np.uint64(32)).astype(np.int64) % buckets
                order = np.argsort(bucket, kind="stable")
                held, start = np.unique(bucket[order], return_index=True)
                start = np.append(start, len(order))
                yield pa.RecordBatch.from_arrays([
                    pa.array(held.astype(np.int32)), lists(pairs[order].astype(np.uint32).view(np.int32), start),
                    lists(signed(np.repeat(tags, kept)[order]), start)], ["bucket", "pairs", "keys"])

    return documents.mapInArrow(run, "bucket int, pairs array<int>, keys array<bigint>")


def met_pairs(listed: DataFrame, buckets: int, few: int = 1, percent: int = PERCENT) -> DataFrame:
    """``pair, key, leader`` of the pairs that several different lines have; some rows may come twice.

    The leader is one of the pair's lines.  Near copies share many pairs but few
    leaders, so ``leader, key`` brings the same lines together in far fewer rows.
    Where up to ``few`` lines have a pair, their keys must be tags: only lines
    that may be similar, if by way of others, get a leader in common.
    A task remembers no more lines of a pair than that, so a pair that very many
    lines have takes little memory.
    """
    def rows(*columns):
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["pair", "key", "leader"])

    def run(batches):
        pair, key, told = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
        waiting, size = [], 0

        def merge():
            nonlocal pair, key, told
            pair, key = (np.concatenate([x, *more]) for x, more in zip((pair, key), zip(*waiting, strict=True), strict=True))
            told = np.append(told, np.zeros(len(pair) - len(told), dtype=bool))
            order = np.lexsort((key, ~told, pair))
            pair, key, told = pair[order], key[order], told[order]
            new = np.append(True, (pair[1:] != pair[:-1]) | (key[1:] != key[:-1]))
            pair, key, told = pair[new], key[new], told[new]
            first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
            lines = np.diff(np.append(first, len(pair)))
            crowded = np.repeat((lines > few) | np.logical_or.reduceat(told, first), lines)
            out = crowded & ~told
            found = rows(pair[out], key[out], np.repeat(key[first], lines)[out])
            kept = ~crowded
            kept[first] = True
            pair, key, told = pair[kept], key[kept], crowded[kept]
            return found

        def compared():
            one, two = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for apart in range(1, few):
                at = np.flatnonzero(pair[apart:] == pair[:-apart])
                if not len(at):
                    break
                at = at[may_resemble(key[at], key[at + apart], percent)]
                one.append(at)
                two.append(at + apart)
            one, two = np.concatenate(one), np.concatenate(two)
            leader, before = np.arange(len(pair)), None
            while before is None or (leader != before).any():
                before = leader.copy()
                np.minimum.at(leader, two, leader[one])
                np.minimum.at(leader, one, leader[two])
            at = np.union1d(one, two)
            return rows(pair[at], key[at], key[leader[at]])

        for batch in batches:
            pairs, keys = batch.column("pairs"), batch.column("keys")
            bucket = np.repeat(batch.column("bucket").to_numpy().astype(np.int64), pc.list_value_length(pairs).to_numpy())
            waiting.append(((bucket << 32) | pairs.flatten().to_numpy().view(np.uint32), keys.flatten().to_numpy()))
            size += len(bucket)
            if size > max(CHUNK, len(pair)):
                yield merge()
                waiting, size = [], 0
        if size:
            yield merge()
        yield compared()

    return listed.repartition(buckets, "bucket").mapInArrow(run, "pair bigint, key bigint, leader bigint")


def listed_words(documents: DataFrame, rarity: np.ndarray) -> DataFrame:
    """All words of the lines that ``documents`` lists in ``lines(line, key)``."""
    def run(batches):
        for batch in batches:
            for block in text_blocks(batch):
                words, document, number = lines_of(block)
                full, ranked, bounds = line_words(words, rarity)
                place = {(d, n): i for i, (d, n) in enumerate(zip(document[full].tolist(), number[full].tolist(), strict=True))}
                asked = [(x["key"], place[i, x["line"]]) for i, xs in enumerate(block.column("lines").to_pylist())
                         for x in xs if (i, x["line"]) in place]
                parts = [ranked[bounds[i]: bounds[i + 1]] for _, i in asked]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in parts])])
                flat = np.concatenate([*parts, ranked[:0]])
                yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in asked], pa.int64()), lists(signed(flat), offsets)], ["key", "words"])

    return documents.mapInArrow(run, "key bigint, words array<bigint>").dropDuplicates(["key"])


def near(percent: int, *more: str) -> Column:
    """Whether the lines ``a`` and ``b`` of a group may be similar by their sizes and sketches, and ``more`` holds."""
    apart = "bit_count(a.sketch ^ b.sketch)"  # words that only one has, or fewer
    return F.expr(" AND ".join([
        "a.leader = b.leader", "a.key != b.key", f"100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n)",
        f"{100 + percent} * {apart} <= {100 - percent} * (a.n + b.n)", *more]))


def like_earlier(groups: DataFrame, documents: DataFrame, rarity: np.ndarray, percent: int) -> DataFrame:
    """``key`` of the lines of ``groups(leader, key, n, sketch, place)`` that resemble an earlier one of their group.

    Most resemble the first of a group.  Only for the others are the words of
    more lines brought together, and one similar line ends the search.
    """
    def with_partner(lines, others, *more):
        return lines.alias("a").join(others.alias("b"), near(percent, *more), "left_semi")

    groups = written(groups, "line-groups")
    groups = written(with_partner(groups, groups), "near-lines")
    asked = groups.select("key", "place").distinct().select("place.doc_id", "place.part", F.struct("place.line", "key").alias("x"))
    asked = written(asked.groupBy("doc_id", "part").agg(F.collect_list("x").alias("lines")), "asked-lines")
    sets = written(listed_words(sifted(documents, asked).join(asked, ["doc_id", "part"]), rarity), "line-words")
    similar = f"{100 + percent} * size(array_intersect(a.words, b.words)) >= {percent} * (size(a.words) + size(b.words))"

    heads = groups.groupBy("leader").agg(F.min_by(F.struct("key", "n", "sketch", "place"), "place").alias("x")).select("leader", "x.*")
    pairs = groups.alias("a").join(heads.alias("b"), near(percent)).select("a.key", F.col("b.key").alias("head")).distinct()
    gone = pairs.join(sets.alias("a"), "key").join(sets.alias("b"), F.expr("head = b.key")).where(similar).select("a.key").distinct()
    gone = written(gone, "like-first")

    others = groups.join(heads.select("leader", "key"), ["leader", "key"], "left_anti")
    left = written(with_partner(others.join(gone, "key", "left_anti"), others, "b.place < a.place"), "lines-left")
    others = written(with_partner(others, left, "a.place < b.place"), "lines-before")
    return gone.union(with_partner(left.join(sets, "key"), others.join(sets, "key"), "b.place < a.place", similar).select("key").distinct())


def parted(documents: DataFrame) -> DataFrame:
    """``doc_id, part, text``: ``part`` tells different texts under one id apart."""
    return documents.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("part"), "text")


def resembling_lines(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The lines of ``documents(doc_id, text)`` that an earlier one resembles: ``doc_id, part, line``.

    ``part`` is a hash of the text that holds the line.  Lines are ordered by
    ``doc_id``, ``part`` and their number in the text, from 0; they end at line
    feeds.  Rows equal in id and text count as one.  Words are runs of anything but ASCII white space, A-Z
    lower-cased.  A line goes if the Jaccard similarity of its distinct words
    with those of any earlier line reaches ``percent``; lines without words
    never do.  NULL texts have no lines.  Rows without an
    id come first, but only equal lines are removed on their account, and
    :func:`without_repeated_lines` leaves their own texts whole.
    ``percent`` must be over 60, or short lines need not share a pair; up to
    66, lines of one or two distinct words only match equal ones.
    """
    if not 60 < percent <= 100:
        raise ValueError(f"percent must be over 60 and at most 100, not {percent}")
    ship_package(documents.sparkSession)
    rows = parted(documents)
    counts = word_slots(rows)
    rarity = np.argsort(np.argsort(counts, kind="stable")).astype(np.uint64)
    lines = written(line_sets(rows, rarity), "lines")
    place = F.struct("doc_id", "part", "line")
    first = written(lines.groupBy("key").agg(F.min(place).alias("place"), F.count("*").alias("copies"), F.min("tag").alias("tag"),
                                             F.min("n").alias("n"), F.min("sketch").alias("sketch")), "line-places")
    buckets = max(32, 1 << (int(counts.sum()) // CHUNK).bit_length())
    met = met_pairs(prefix_pairs(rows, rarity, percent, buckets), buckets, FEW, percent)
    met = written(met.select("leader", F.col("key").alias("tag")).distinct(), "met")
    gone = like_earlier(met.join(first.drop("copies"), "tag").drop("tag"), rows, rarity, percent).withColumn("gone", F.lit(True))
    marks = first.join(gone, "key", "left").where("gone OR copies > 1").select("key", F.col("place").alias("first"), "gone")
    return lines.join(written(marks, "marks"), "key").where(F.col("gone") | (F.col("first") < place)).select("doc_id", "part", "line")


def without_repeated_lines(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, text, n_lines, n_removed`` with the lines of :func:`resembling_lines` taken out of each text."""
    gone = resembling_lines(documents, percent).groupBy("doc_id", "part").agg(F.collect_set("line").alias("gone"))
    rows = parted(documents).join(written(gone, "gone-lines"), ["doc_id", "part"], "left")
    lines = F.split(F.col("text"), "\n", -1)
    kept = F.filter(lines, lambda x, i: F.coalesce(~F.array_contains("gone", i), F.lit(True)))
    return rows.select("doc_id", F.array_join(kept, "\n").alias("text"), F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                       F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))
