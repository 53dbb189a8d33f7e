"""Benchmark passages in a collection, found by latent semantic retrieval.

Benchmark items are cut into passages, and so is every document.  Both are
TF-IDF vectors over the words of the items, with word counts taken over all
documents; words that many items share weigh less.  A randomised singular value decomposition of the passages gives
a latent space; passages near an item there are candidates.  A candidate
counts as a leak if the longest common subsequence of words with the item is
long enough, and for a loose match if it holds the item's answer as well:
its last sentence.

Items are taken in blocks of ``ITEMS``, so what a task holds does not grow
with the benchmark.  The collection is read twice for each block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripworks.llm.blocks import LOWER, NOT_LETTERS, Words, mixed, signed, text_blocks, text_bytes
from tripworks.llm.storage import written
from tripworks.session import ship_package

ITEMS = 1000
#: Words of a passage; passages start every STEP words.
STEP = 16
LENGTH = 2 * STEP
RANK = 64
#: Least cosine of a candidate; least shares of an item's words in common order, alone and with its answer.
NEAR = 0.5
CLOSE = 0.8
LOOSE = 0.6
#: Bytes of text taken at a time: a word of it that items have takes up to 128 numbers.
BLOCK = 1 << 19
#: Words in more than this share of the distinct items say little about one of them and weigh less.
COMMON = 0.05


def words_of(texts: pa.Array) -> Words:
    """Words of letters and digits, A-Z lower-cased."""
    raw, offsets = text_bytes(texts)
    digits = np.arange(256)
    return Words(LOWER[raw], offsets, NOT_LETTERS & ~((digits >= 48) & (digits <= 57)))


@dataclass
class Terms:
    """The words of a block of items, and quick lookup of them."""

    hashes: np.ndarray  # sorted
    shares: np.ndarray  # of a full weight: under 1 for words that many items have

    def __post_init__(self):
        self.likely = np.zeros(1 << 16, dtype=bool)
        self.likely[(self.hashes >> np.uint64(48)).astype(np.int64)] = True

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of known words, and which words they are."""
        at = np.flatnonzero(self.likely[(hashes >> np.uint64(48)).astype(np.int64)])
        term = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        good = self.hashes[term] == hashes[at]
        return at[good], term[good]


class Cells:
    """Hits of a block summed up by cells of STEP words; a passage is a cell and the next one of its row."""

    def __init__(self, words: Words, at: np.ndarray):
        sizes = np.diff(words.first)
        per_row = -(-sizes // STEP)
        self.base = np.cumsum(per_row) - per_row
        row = np.searchsorted(words.first, at, side="right") - 1
        self.cell = self.base[row] + (at - words.first[row]) // STEP
        self.count = int(per_row.sum())
        self.last = np.zeros(self.count, dtype=bool)
        self.last[(self.base + per_row - 1)[per_row > 0]] = True

    def passages(self, values: np.ndarray) -> np.ndarray:
        """Sums of ``values`` (one row a hit, in order of position) over passages."""
        sums = np.zeros((self.count + 1, *values.shape[1:]), dtype=np.float32)
        first = np.flatnonzero(np.diff(self.cell, prepend=-1))
        place = np.arange(len(self.cell)) - np.repeat(first, np.diff(np.append(first, len(self.cell))))
        for i in range(int(place.max(initial=-1)) + 1):  # at most STEP hits a cell
            now = np.flatnonzero(place == i)
            sums[self.cell[now]] += values[now]
        follow = sums[1:].copy()
        follow[self.last] = 0
        return sums[:-1] + follow


def test_matrix(hashes: np.ndarray, columns: int = RANK) -> np.ndarray:
    """Random signs for every word, the same in every task."""
    bits = mixed(hashes)
    return (((bits[:, None] >> np.arange(columns, dtype=np.uint64)) & np.uint64(1)).astype(np.float32) * 2 - 1)


@dataclass
class Benchmark:
    """A block of items, ready for the search."""

    item_ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    terms: Terms
    kinds: list[tuple[np.ndarray, np.ndarray]]  # each item's distinct words, sorted, and their counts
    weights: np.ndarray | None = None  # inverse document frequencies
    latent: np.ndarray | None = None  # weighted basis: a row for each word
    queries: np.ndarray | None = None  # unit vectors of the items' passages
    owners: np.ndarray | None = None  # the item of each query
    least: float = 0.0

    @classmethod
    def of(cls, rows: list, common: dict[int, float]) -> Benchmark:
        texts = [row["text"] or "" for row in rows]
        found = words_of(pa.array(texts, pa.string()))
        words = [found.hashes[a:b] for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
        last = words_of(pa.array([re.split(r"(?<=[.?!])\s+", text.strip())[-1] for text in texts], pa.string()))
        answers = [last.hashes[a:b] for a, b in zip(last.first[:-1], last.first[1:], strict=True)]
        kinds = np.unique(found.hashes)
        shares = np.array([common.get(x, 1.0) for x in kinds.tolist()], dtype=np.float32)
        return cls([row["item_id"] for row in rows], words, answers, Terms(kinds, shares),
                   [np.unique(x, return_counts=True) for x in words])

    def fit(self, counts: np.ndarray, product: np.ndarray, passages: int) -> None:
        """Set weights and latent space from word counts and the passages' product with the test matrix.

        The product is G R, with G the words' inner products over all
        passages and R random.  With the weights D, D G R = (D G D) (R / D),
        so it sketches the weighted matrix although D was not known when it
        was summed up.  The items' own passages join with equal total weight,
        which keeps words alive that the collection has only rarely.
        """
        self.weights = np.log1p(passages / (1 + counts)).astype(np.float32) * self.terms.shares
        rows, owners = [], []
        for i, words in enumerate(self.words):
            for begin in range(0, max(1, len(words) - STEP + 1), LENGTH):
                _, term = self.terms.hits(words[begin: begin + LENGTH])
                if len(term):
                    rows.append(np.bincount(term, minlength=len(self.terms.hashes)).astype(np.float32))
                    owners.append(i)
        weighted = np.array(rows, dtype=np.float32).reshape(-1, len(self.terms.hashes)) * self.weights
        random = test_matrix(self.terms.hashes)
        sketch, own = self.weights[:, None] * product.astype(np.float32), weighted.T @ (weighted @ random)
        sketch *= np.linalg.norm(own) / max(float(np.linalg.norm(sketch)), 1e-9)
        basis, _, _ = np.linalg.svd(np.hstack([sketch, own]), full_matrices=False)
        self.latent = self.weights[:, None] * basis[:, : 2 * RANK]
        queries = weighted @ basis[:, : 2 * RANK]
        self.queries = queries / np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-9)
        self.owners = np.array(owners, dtype=np.int64)
        self.least = NEAR ** 2 * float((weighted ** 2).sum(axis=1).min()) if len(rows) else np.inf

    def candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """``(row, first word of the passage, item)`` of passages near an item."""
        at, term = self.terms.hits(words.hashes)
        cells = Cells(words, at)
        heavy = np.flatnonzero(cells.passages(self.weights[term] ** 2) >= self.least)
        if not len(heavy) or not len(self.queries):
            return
        wanted = np.zeros(cells.count + 1, dtype=bool)
        wanted[heavy] = wanted[heavy + 1] = True
        used = wanted[cells.cell]
        cells.cell = cells.cell[used]
        vectors = cells.passages(self.latent[term[used]])[heavy]
        near = vectors @ self.queries.T >= NEAR * np.linalg.norm(vectors, axis=1, keepdims=True)
        passage, query = np.nonzero(near)
        cell = heavy[passage]
        row = np.searchsorted(cells.base, cell, side="right") - 1
        begin = words.first[row] + (cell - cells.base[row]) * STEP
        yield from dict.fromkeys(zip(row.tolist(), begin.tolist(), self.owners[query].tolist(), strict=True))

    def leaks(self, texts: pa.Array) -> dict[tuple[int, int], tuple[float, int]]:
        """For every row and item that match: the share of the item's words, and the word where the passage starts."""
        found, out = words_of(texts), {}
        for row, begin, item in self.candidates(found):
            if out.get((row, item), (0, 0))[0] >= 1:
                continue
            size = len(self.words[item])
            a, b = max(found.first[row], begin - size), min(found.first[row + 1], begin + LENGTH + size)
            near = found.hashes[a:b]
            kinds, counts = self.kinds[item]
            at = np.minimum(np.searchsorted(kinds, near), len(kinds) - 1)
            seen = np.zeros(len(kinds), dtype=bool)
            seen[at[kinds[at] == near]] = True
            if counts[seen].sum() < LOOSE * size:  # no subsequence is longer than that
                continue
            share = common_subsequence(self.words[item], near) / size
            if share >= CLOSE or share >= LOOSE and answered(self.answers[item], near):
                if share > out.get((row, item), (0, 0))[0]:
                    out[row, item] = share, int(begin - found.first[row])
        return out


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, one numpy pass for each element of ``a``."""
    row = np.zeros(len(b) + 1, dtype=np.int32)
    for x in a:
        row[1:] = np.maximum(row[1:], row[:-1] + (b == x))
        np.maximum.accumulate(row, out=row)
    return int(row[-1])


def answered(answer: np.ndarray, near: np.ndarray) -> bool:
    return common_subsequence(answer, near) >= CLOSE * len(answer)


def counted(documents: DataFrame, terms: Terms) -> tuple[np.ndarray, np.ndarray, int]:
    """Word counts over passages, the passages' product with the test matrix, and their number."""
    ship_package(documents.sparkSession)
    random = test_matrix(terms.hashes) * terms.shares[:, None]

    def run(batches):
        counts = np.zeros(len(terms.hashes), dtype=np.int64)
        product, passages = np.zeros_like(random), 0
        for batch in batches:
            for block in text_blocks(batch, limit=BLOCK):
                words = words_of(block.column("text"))
                at, term = terms.hits(words.hashes)
                cells = Cells(words, at)
                passages += cells.count
                if not len(term):
                    continue
                counts += np.bincount(term, minlength=len(counts))
                sums = cells.passages(random[term])
                order = np.argsort(term, kind="stable")
                kinds, first = np.unique(term[order], return_index=True)
                product[kinds] += np.add.reduceat(sums[cells.cell[order]], first, axis=0)
        seen = np.flatnonzero(counts)
        columns = [pa.array([-1, *seen.tolist()], pa.int32()), pa.array([passages, *counts[seen].tolist()], pa.int64())]
        rows = np.vstack([np.zeros((1, RANK)), product[seen]]).astype(np.float64)
        yield pa.RecordBatch.from_arrays(columns + [pa.array(x) for x in rows.T], ["term", "n", *names])

    names = [f"x{i}" for i in range(RANK)]
    parts = documents.select("text").mapInArrow(run, "term int, n bigint, " + ", ".join(f"{x} double" for x in names))
    total = parts.groupBy("term").agg(*[F.sum(x).alias(x) for x in ["n", *names]]).toPandas()  # a row for each of the items' words
    counts, product = np.zeros(len(terms.hashes), dtype=np.int64), np.zeros(random.shape)
    known = total[total.term >= 0]
    counts[known.term], product[known.term] = known.n, known[names]
    return counts, product, int(total.n[total.term < 0].sum())


def common_words(benchmark: DataFrame) -> dict[int, float]:
    """The words that many distinct items have, by hash, with the share of a full weight that is left to them.

    Repeated items count once.  However large the benchmark, at most
    1 / COMMON times as many words are common as an item has on average.
    """
    def run(batches):
        for batch in batches:
            for block in text_blocks(batch):
                words = words_of(block.column("text"))
                rows = np.unique(np.rec.fromarrays([words.rows(), words.hashes], names="row,word"))
                kinds, counts = np.unique(rows.word, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(signed(kinds)), pa.array(counts.astype(np.int64))], ["word", "n"])

    ship_package(benchmark.sparkSession)
    texts = benchmark.select("text").where("text IS NOT NULL").distinct()
    total = texts.count()
    most = max(2, COMMON * total)
    found = texts.mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") > most)
    return {x["word"] % (1 << 64): float(np.log1p(total / x["n"]) / np.log1p(total / most)) for x in found.collect()}


def benchmark_blocks(documents: DataFrame, benchmark: DataFrame) -> Iterator[Benchmark]:
    """The items of ``benchmark(item_id, text)`` in fitted blocks of at most ITEMS."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").orderBy("item_id", "text")
    common, rows, waiting = common_words(benchmark), items.toLocalIterator(), True
    while waiting:
        chunk = [row for _, row in zip(range(ITEMS), rows)]
        waiting = len(chunk) == ITEMS
        block = Benchmark.of(chunk, common) if chunk else None
        if block and len(block.terms.hashes):
            block.fit(*counted(documents, block.terms))
            yield block


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds.

    Returns ``doc_id, item_id, share`` (of the item's words in common order)
    and ``first_word`` (where the passage starts).  NULL and empty texts on
    either side match nothing; repeated rows give repeated pairs.
    """
    spark, out = documents.sparkSession, None
    schema = "doc_id bigint, item_id bigint, share double, first_word bigint"
    for block in benchmark_blocks(documents, benchmark):
        def run(batches, block=block):
            for batch in batches:
                for part in text_blocks(batch, limit=BLOCK):
                    leaks = block.leaks(part.column("text"))
                    rows = pa.array([row for row, _ in leaks], pa.int64())
                    yield pa.RecordBatch.from_arrays([
                        part.column("doc_id").take(rows), pa.array([block.item_ids[i] for _, i in leaks], pa.int64()),
                        pa.array([x for x, _ in leaks.values()], pa.float64()), pa.array([x for _, x in leaks.values()], pa.int64()),
                    ], ["doc_id", "item_id", "share", "first_word"])

        found = documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)
        out = found if out is None else out.union(found)
    return out if out is not None else spark.createDataFrame([], schema)


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item, with all their columns."""
    kept = documents
    for number, block in enumerate(benchmark_blocks(documents, benchmark)):
        def run(batches, block=block):
            for batch in batches:
                for part in text_blocks(batch, limit=BLOCK):
                    clean = np.ones(part.num_rows, dtype=bool)
                    clean[[row for row, _ in block.leaks(part.column("text"))]] = False
                    yield part.filter(pa.array(clean))

        kept = (written(kept, "clean") if number else kept).mapInArrow(run, documents.schema)
    return kept
