"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over word stems, namely those that toxic and other
examples do not have alike.  A text's K nearest examples by
cosine are found exactly with a block-max index: examples lie in blocks, and
for every stem the index keeps the greatest weight in each block.  A text's
product with these maxima bounds its similarity to any example of a block, so
a block whose bound is below the K-th best similarity so far is skipped.  The
neighbours vote with weights that grow with similarity, and a logistic curve
fitted on the examples themselves turns the vote into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripworks.llm.blocks import NOT_LETTERS, Words, lists, signed, text_blocks, text_bytes
from tripworks.llm.storage import written
from tripworks.session import ship_package

#: Labelled examples taken of each class, about.
PER_CLASS = 2000
#: Bytes of a word that make its stem.
STEM = 6
#: Stems count whose share among toxic and other examples differs by so many standard errors.
TELLING = 4.5
NEIGHBOURS = 15
BLOCK = 64


def stems(texts: pa.Array) -> Words:
    """Lower-cased runs of letters, hashed by their first bytes."""
    return Words(*text_bytes(pc.utf8_lower(texts)), separators=NOT_LETTERS, stem=STEM)


def choose_examples(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """About ``per_class`` documents of each label, by a hash of ``doc_id``: ``doc_id, text, toxic, weight``.

    ``weight`` is the number of labelled documents that an example stands
    for.  Labels other than 0 and 1 are ignored; of several labels of one
    document the greatest counts.
    """
    known = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.join(documents.select("doc_id"), "doc_id", "left_semi")
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, per_class / max(1, sizes.get(1, 0))).otherwise(per_class / max(1, sizes.get(0, 0)))
    chosen = known.withColumn("weight", F.greatest(F.lit(1.0), 1 / share)).where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    chosen = written(chosen, "examples")  # about twice per_class rows, whatever the collection's size
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def stem_counts(examples: DataFrame) -> DataFrame:
    """The stems of each example and how often it has them."""
    def run(batches):
        for batch in batches:
            for block in text_blocks(batch):
                words = stems(block.column("text"))
                pairs = [np.unique(words.hashes[a:b], return_counts=True) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x, _ in pairs])])
                columns = [lists(np.concatenate([x[i] for x in pairs]).view(np.int64), offsets) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [*(block.column(x) for x in ("doc_id", "toxic", "weight")), *columns], ["doc_id", "toxic", "weight", "stems", "counts"])

    return examples.select("doc_id", "text", "toxic", "weight").mapInArrow(
        run, "doc_id bigint, toxic int, weight double, stems array<bigint>, counts array<bigint>")


def stem_frequencies(documents: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many of all documents each stem of the sorted ``vocabulary`` occurs, and their number."""
    def run(batches):
        total, rows = np.zeros(len(vocabulary), dtype=np.int64), 0
        for batch in batches:
            for block in text_blocks(batch):
                row, term, _ = term_counts(stems(block.column("text")), vocabulary)
                total += np.bincount(term, minlength=len(vocabulary))
                rows += block.num_rows
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *seen.tolist()], pa.int32()), pa.array([rows, *total[seen].tolist()], pa.int64())], ["term", "n"])

    parts = documents.select("text").mapInArrow(run, "term int, n bigint")
    counts, rows = np.zeros(len(vocabulary)), 0
    for row in parts.groupBy("term").agg(F.sum("n").alias("n")).toPandas().itertuples():  # a row for each stem of the examples
        if row.term < 0:
            rows = int(row.n)
        else:
            counts[row.term] = row.n
    return counts, rows


def term_counts(words: Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of every known stem in each row."""
    if not len(vocabulary) or not len(words):
        return (np.zeros(0, dtype=np.int64),) * 3
    at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    good = vocabulary[at] == words.hashes
    cell, counts = np.unique(words.rows()[good] * len(vocabulary) + at[good], return_counts=True)
    return cell // len(vocabulary), cell % len(vocabulary), counts


@dataclass
class Examples:
    """A block-max index over the examples' unit vectors."""

    vocabulary: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    blocks: list[tuple[np.ndarray, np.ndarray, int]]  # stems, weights (stem x example), first example
    bounds: np.ndarray  # greatest weight of a stem in each block
    curve: tuple[float, float] = (0.0, 0.0)
    alone: float = 0.5  # the toxic share of texts without neighbours

    def weights(self, row: np.ndarray, term: np.ndarray, counts: np.ndarray, rows: int) -> np.ndarray:
        """Unit TF-IDF vectors; rows without a known stem stay zero."""
        out = np.zeros((rows, len(self.vocabulary)), dtype=np.float32)
        out[row, term] = (1 + np.log(counts)) * self.idf[term]
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def nearest(self, vectors: np.ndarray, apart: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Similarities and numbers of the K nearest examples, nearest first; ``apart[i]`` is not counted for row i."""
        rows = np.arange(len(vectors))
        best = np.zeros((len(vectors), NEIGHBOURS), dtype=np.float32)
        who = np.full(best.shape, -1)
        bounds = vectors @ self.bounds
        for number in np.argsort(-bounds.sum(axis=0)):
            terms, weights, first = self.blocks[number]
            open_ = rows[bounds[:, number] > best[:, -1]]
            if not len(open_):
                continue
            near = vectors[np.ix_(open_, terms)] @ weights
            if apart is not None:
                own = apart[open_] - first
                inside = (own >= 0) & (own < near.shape[1])
                near[np.flatnonzero(inside), own[inside]] = 0
            both = np.hstack([best[open_], near])
            order = np.argsort(-both, axis=1, kind="stable")[:, :NEIGHBOURS]
            names = np.hstack([who[open_], np.broadcast_to(first + np.arange(near.shape[1]), near.shape)])
            best[open_], who[open_] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)
        return best, np.where(best > 0, who, -1)

    def votes(self, near: np.ndarray, who: np.ndarray) -> np.ndarray:
        """The toxic share of the neighbours, nearer ones counting more, as log odds."""
        weight = near.astype(np.float64) ** 4
        toxic = (weight * (self.toxic[who] * (who >= 0))).sum(axis=1)
        return np.log((toxic + 1e-3 * weight.sum(axis=1) + 1e-12) / (weight.sum(axis=1) * 1.001 - toxic + 1e-12))

    def scores(self, near: np.ndarray, who: np.ndarray) -> np.ndarray:
        if not len(self.toxic):
            return np.full(len(near), self.alone)
        slope, level = self.curve
        odds = slope * self.votes(near, who) + level
        return np.where(who[:, 0] >= 0, 1 / (1 + np.exp(-np.clip(odds, -30, 30))), self.alone)


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and level of the curve that fits ``y`` best, by Newton's method with a little damping."""
    design, fit = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    weight = weight / weight.sum() * len(x)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        slope = design.T @ (weight * (p - y)) + 1e-3 * fit
        bend = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        fit = fit - np.linalg.solve(bend, slope)
    return float(fit[0]), float(fit[1])


def telling_stems(stems_of: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The sorted stems whose document share differs between the two classes."""
    flat = np.concatenate([*stems_of, np.zeros(0, dtype=np.int64)]).astype(np.int64).view(np.uint64)
    kinds, which = np.unique(flat, return_inverse=True)
    bad = np.repeat(toxic, [len(x) for x in stems_of]).astype(bool)
    n1, n0 = max(1, int(toxic.sum())), max(1, int((1 - toxic).sum()))
    a, b = np.bincount(which[bad], minlength=len(kinds)), np.bincount(which[~bad], minlength=len(kinds))
    share = (a + b + 1) / (n1 + n0 + 2)
    return kinds[np.abs(a / n1 - b / n0) >= TELLING * np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))]


def learn(documents: DataFrame, examples: DataFrame) -> Examples:
    """Index ``examples`` (see :func:`choose_examples`) with stem frequencies over all ``documents``."""
    ship_package(documents.sparkSession)
    rows = stem_counts(examples).toPandas()  # PER_CLASS rows a class
    vocabulary = telling_stems(rows.stems, rows.toxic.to_numpy())
    frequency, total = stem_frequencies(documents, vocabulary)
    out = Examples(vocabulary, np.log((1 + total) / (1 + frequency)).astype(np.float32), None, None, [], None)
    cells = [(i, stem, n) for i, (s, c) in enumerate(zip(rows.stems, rows.counts, strict=True)) for stem, n in zip(s, c, strict=True)]
    row, stem, counts = (np.array([x[i] for x in cells], dtype=np.int64) for i in range(3))
    at = np.minimum(np.searchsorted(vocabulary, stem.view(np.uint64)), max(0, len(vocabulary) - 1))
    good = vocabulary[at] == stem.view(np.uint64) if len(vocabulary) else np.zeros(len(stem), dtype=bool)
    vectors = out.weights(row[good], at[good], counts[good], len(rows))
    # texts whose most frequent word is the same are mostly of one language; together they give tight bounds
    frequent = np.where(vectors > 0, frequency.astype(np.float32), -1).argmax(axis=1) if len(vocabulary) else np.zeros(len(rows))
    order = np.lexsort((rows.doc_id, rows.toxic, frequent))
    vectors, rows = vectors[order], rows.iloc[order]
    out.ids, out.toxic = rows.doc_id.to_numpy(), rows.toxic.to_numpy()
    for first in range(0, len(rows), BLOCK):
        part = vectors[first: first + BLOCK]
        terms = np.flatnonzero(part.any(axis=0))
        out.blocks.append((terms, np.ascontiguousarray(part[:, terms].T), first))
    out.bounds = np.array([vectors[i: i + BLOCK].max(axis=0) for i in range(0, len(rows), BLOCK)]).reshape(len(out.blocks), len(vocabulary)).T
    if len(rows):
        found = [out.nearest(vectors[i: i + BLOCK], np.arange(i, min(i + BLOCK, len(rows)))) for i in range(0, len(rows), BLOCK)]
        near, who = (np.concatenate([x[i] for x in found]) for i in (0, 1))
        weight, some = rows.weight.to_numpy(), who[:, 0] >= 0
        if some.any():
            out.curve = logistic(out.votes(near, who)[some], out.toxic[some], weight[some])
        # as if one more text, of the usual kind, had no neighbours
        usual = (weight * out.toxic).sum() / weight.sum()
        out.alone = float(((weight * out.toxic)[~some].sum() + usual) / (weight[~some].sum() + 1))
    return out


def score(documents: DataFrame, examples: Examples) -> DataFrame:
    """``doc_id``, ``score`` and the nearest examples, ``evidence(doc_id, similarity, toxic)``, of every document.

    The score is the probability that the document is toxic.  A text without
    any telling stem (NULL and empty ones too) has no neighbours and gets the
    toxic share of such examples; without any examples every score is 0.5.
    """
    def run(batches):
        for batch in batches:
            for block in text_blocks(batch):
                row, term, counts = term_counts(stems(block.column("text")), examples.vocabulary)
                near, who = examples.nearest(examples.weights(row, term, counts, block.num_rows))
                good = who >= 0
                which = who[good]
                evidence = pa.StructArray.from_arrays(
                    [pa.array(examples.ids[which], pa.int64()), pa.array(near[good], pa.float64()), pa.array(examples.toxic[which], pa.int32())],
                    ["doc_id", "similarity", "toxic"])
                offsets = np.concatenate([[0], np.cumsum(good.sum(axis=1))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    block.column("doc_id"), pa.array(examples.scores(near, who), pa.float64()),
                    pa.ListArray.from_arrays(pa.array(offsets), evidence)], ["doc_id", "score", "evidence"])

    ship_package(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, score double, evidence array<struct<doc_id: bigint, similarity: double, toxic: int>>")
