"""Removal of long passages that an earlier document has already: seed and extend.

1. Seeds.  Winnowing picks an anchor for every window of ``LENGTH`` words: its
   smallest hash of SEED consecutive words.  Windows in a row with the same
   anchor form a run, so a document has about one run for every twenty words.
   Equal windows have equal anchors; runs whose anchor no other document has
   are done with.
2. Extension.  A run whose whole stretch of words an earlier document has is a
   match from end to end.  Others are extended word by word on both sides of
   the anchor: a window counts as matched as far as the hash of its words is
   also found in an earlier document.
3. Matched windows that overlap join into maximal repeats, whose words go.

Documents are never paired with each other: "found earlier" is a smallest
``doc_id`` for each key, which Spark sums up before it shuffles, so a passage
that a third of all documents share costs no more than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripworks.llm.blocks import Spans, Words, signed, text_blocks, text_bytes
from tripworks.llm.storage import written
from tripworks.session import ship_package

LENGTH = 50
SEED = 10


def window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def runs_of(words: Words, spans: Spans, length: int = LENGTH, seed: int = SEED) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: row, first window, number of windows, anchor, and hash of all their words."""
    if len(words) < length:
        return {x: np.zeros(0, dtype=np.int64) for x in ("row", "begin", "windows", "anchor", "stretch")}
    begins = np.arange(len(words) - seed + 1)
    anchor = window_least(spans.of(begins, begins + seed), length - seed + 1)
    row = words.rows()
    whole = row[: len(anchor)] == row[length - 1:]
    at = np.flatnonzero(whole)
    change = np.ones(len(at), dtype=bool)
    change[1:] = (np.diff(at) > 1) | (anchor[at][1:] != anchor[at][:-1]) | (row[at][1:] != row[at][:-1])
    first = np.flatnonzero(change)
    size = np.diff(np.append(first, len(at)))
    begin = at[first]
    return {"row": row[begin], "begin": begin - words.first[row[begin]], "windows": size, "anchor": signed(anchor[begin]),
            "stretch": signed(spans.of(begin, begin + size + length - 1))}


def seeds(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    def run(batches):
        for batch in batches:
            for block in text_blocks(batch):
                words = Words(*text_bytes(block.column("text")))
                found = runs_of(words, Spans(words.hashes), length)
                yield pa.RecordBatch.from_arrays([
                    block.column("doc_id").take(pa.array(found["row"])), pa.array(found["anchor"]), pa.array(found["stretch"]),
                    pa.array(found["begin"].astype(np.int32)), pa.array(found["windows"].astype(np.int32)),
                ], ["doc_id", "anchor", "stretch", "begin", "windows"])

    return documents.mapInArrow(run, "doc_id bigint, anchor bigint, stretch bigint, begin int, windows int")


def windows(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Hashes of the windows that ``documents`` lists in ``runs(begin, windows)``."""
    def run(batches):
        for batch in batches:
            for block in text_blocks(batch):
                words = Words(*text_bytes(block.column("text")))
                spans, rows, begins = Spans(words.hashes), [], []
                for i, runs in enumerate(block.column("runs").to_pylist()):
                    for x in runs:
                        begins.append(np.arange(x["begin"], x["begin"] + x["windows"]))
                        rows.append(np.full(x["windows"], i))
                row, begin = np.concatenate(rows), np.concatenate(begins)
                at = words.first[row] + begin
                yield pa.RecordBatch.from_arrays([
                    block.column("doc_id").take(pa.array(row)), pa.array(signed(spans.of(at, at + length))), pa.array(begin.astype(np.int32)),
                ], ["doc_id", "window", "begin"])

    return documents.mapInArrow(run, "doc_id bigint, window bigint, begin int")


def matches(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Runs of windows that start in an earlier document too: ``doc_id, begin, windows``."""
    found = written(seeds(documents, length), "seeds")
    shared = found.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")
    found = written(found.join(shared, "anchor"), "shared-seeds")
    first = found.groupBy("anchor", "stretch").agg(F.min("doc_id").alias("first"))
    several = first.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    found = found.join(first, ["anchor", "stretch"])
    whole = found.where("first < doc_id").select("doc_id", "begin", "windows")
    # the first document with a stretch stands for all that have it
    edges = found.where("first = doc_id").join(several, "anchor").groupBy("doc_id").agg(
        F.collect_list(F.struct("begin", "windows")).alias("runs"))
    edges = written(edges, "edge-runs")
    hashes = written(windows(documents.join(edges, "doc_id"), length), "edge-windows")
    earliest = hashes.groupBy("window").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    part = hashes.join(earliest, "window").where("a < doc_id").select("doc_id", "begin", F.lit(1).alias("windows"))
    return whole.union(part)


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``documents(doc_id, text)`` without the passages of ``length`` words or more that an earlier document has.

    Words are runs of anything but ASCII white space, compared unchanged.
    Every word goes that lies in a window of ``length`` words which also
    starts in a document with a smaller ``doc_id``; what an earlier document
    loses itself still counts.  Returns ``doc_id, n_words, n_removed`` and
    ``text``, the kept words joined by single spaces.  NULL texts have no
    words.  Rows that share a ``doc_id`` are not compared with each other and
    lose the same places; rows without one keep all.
    """
    def run(batches):
        for batch in batches:
            for block in text_blocks(batch):
                words = Words(*text_bytes(block.column("text")))
                delta = np.zeros(len(words) + 1, dtype=np.int32)
                runs = block.column("runs")
                sizes = runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                flat = runs.flatten()
                row = np.repeat(np.arange(block.num_rows), sizes)
                begin = words.first[row] + flat.field("begin").to_numpy(zero_copy_only=False)
                end = begin + flat.field("windows").to_numpy(zero_copy_only=False) + length - 1
                np.add.at(delta, np.minimum(begin, words.first[row + 1]), 1)
                np.add.at(delta, np.minimum(end, words.first[row + 1]), -1)
                keep = np.cumsum(delta)[:-1] == 0
                texts, counts = kept_texts(words, keep)
                total = np.diff(words.first)
                yield pa.RecordBatch.from_arrays([
                    block.column("doc_id"), pa.array(total), pa.array(total - counts), pa.array(texts, pa.string()),
                ], ["doc_id", "n_words", "n_removed", "text"])

    ship_package(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("bigint"), "text")
    listed = matches(rows, length).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "windows")).alias("runs"))
    return rows.join(written(listed, "matches"), "doc_id", "left").mapInArrow(
        run, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def kept_texts(words: Words, keep: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Each row's kept words joined by spaces, as UTF-8, and how many they are."""
    rows = len(words.first) - 1
    kept = np.concatenate([[0], np.cumsum(keep)])
    counts = kept[words.first[1:]] - kept[words.first[:-1]]
    starts, lengths = words.starts[keep], (words.ends - words.starts)[keep] + 1
    upto = np.concatenate([[0], np.cumsum(lengths)])
    source = np.repeat(starts - upto[:-1], lengths) + np.arange(upto[-1])
    data = np.append(words.raw, np.uint8(0x20))[source]
    data[upto[1:] - 1] = 0x20
    ends = upto[kept[words.first]]
    data = data.tobytes()
    return [data[a: max(a, b - 1)] for a, b in zip(ends[:rows].tolist(), ends[1:].tolist(), strict=True)], counts
