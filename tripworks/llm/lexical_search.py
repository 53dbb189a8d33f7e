"""Ranked lexical search for many items at once, by scanning the texts with one automaton.

The distinct terms of all items make an Aho-Corasick automaton.  Each term
stands in it between blanks and every separator of a text counts as a blank,
so a term is found only as a whole word.  One scan finds in how many documents
each term occurs, a second one scores every document for every item and keeps
each task's best.  No index of the documents is built, and their texts are
never shuffled.

Items reach the executors as a broadcast automaton of at most ``TERMS``
distinct terms (and ten times as many pairs of a term and an item).  A larger
set of items is searched in groups of that size, each with scans of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripworks.llm.blocks import text_blocks, text_bytes
from tripworks.llm.storage import written
from tripworks.session import ship_package

#: Distinct terms of one automaton: about 60 MB in each Python worker.
TERMS = 200_000
#: Scores held at once: documents of a step times items.
CELLS = 1 << 21
BEST = 50

#: Separators become blanks, A to Z lower case; all bytes above ASCII belong to words.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

FOUND = "term int, df bigint, documents bigint, words bigint"
RANKED = "item int, doc_id bigint, score bigint"


class Scanner:
    """Counts known terms in texts."""

    def __init__(self, terms: list[str]):
        self.size = len(terms)
        self.automaton = ahocorasick.Automaton()
        for i, term in enumerate(terms):
            self.automaton.add_word(f" {term} ".encode().decode("latin-1"), i)
        if terms:
            self.automaton.make_automaton()

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``(row, term, tf)`` of every term found, and the words of every row."""
        raw, offsets = text_bytes(texts)
        folded = raw.tobytes().translate(FOLDED)
        inside = np.frombuffer(folded, dtype=np.uint8) != 32
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[(offsets > 0) & (offsets < len(raw))]
        begins[edges] = inside[edges]
        upto = np.concatenate([[0], np.cumsum(begins)])
        rows, terms, counts = [], [], []
        for i, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            if begin == end or not self.size:
                continue
            text = f" {folded[begin:end].decode('latin-1')} "
            found = np.fromiter((x for _, x in self.automaton.iter(text)), dtype=np.int64)
            term, tf = np.unique(found, return_counts=True)
            rows.append(np.full(len(term), i))
            terms.append(term)
            counts.append(tf)
        join = lambda x: np.concatenate(x).astype(np.int64) if x else np.zeros(0, dtype=np.int64)
        return join(rows), join(terms), join(counts), upto[offsets[1:]] - upto[offsets[:-1]]


class Best:
    """The best documents of each item so far; equal scores by ascending id."""

    def __init__(self, most: int):
        self.most = most
        self.rows = [np.zeros((3, 0), dtype=np.int64)]
        self.held = 0

    def add(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        self.rows.append(np.stack([item, doc, score]))
        self.held += len(item)
        if self.held > 2 * CELLS:
            self.trim()

    def trim(self) -> np.ndarray:
        item, doc, score = np.concatenate(self.rows, axis=1)
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        kept = np.stack([item, doc, score])[:, place < self.most]
        self.rows, self.held = [kept], 0
        return kept


def _terms(items: DataFrame) -> DataFrame:
    """``item_id, term``: each item's distinct terms."""
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), 0)
    lower = F.transform(words, lambda x: F.translate(x, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return items.select("item_id", F.explode(lower).alias("term")).distinct()


def _groups(pairs: Iterable, most: int) -> Iterator[tuple[list, list[str], np.ndarray, np.ndarray]]:
    """Groups of items with about ``most`` distinct terms: ids, terms, and the pairs of a term and an item."""
    ids, terms, links = [], {}, []
    for item, found in pairs:
        if ids and (len(terms) + len(found) > most or len(links) > 10 * most):
            yield ids, list(terms), *np.array(links).T
            ids, terms, links = [], {}, []
        ids.append(item)
        links += [(terms.setdefault(x, len(terms)), len(ids) - 1) for x in found]
    if ids:
        yield ids, list(terms), *np.array(links).T


def _document_frequencies(documents: DataFrame, terms) -> DataFrame:
    """Per task: documents holding each term; under term -1 all documents with a word, and their words."""

    def count(batches):
        scanner = Scanner(terms.value)
        df = np.zeros(scanner.size + 1, dtype=np.int64)
        documents = words = 0
        for batch in batches:
            for block in text_blocks(batch):
                _, term, _, n = scanner.count(block.column("text"))
                df += np.bincount(term, minlength=scanner.size + 1)
                documents, words = documents + int((n > 0).sum()), words + int(n.sum())
        term = np.append(np.flatnonzero(df), -1)
        none = np.zeros(len(term), dtype=np.int64)
        whole = np.where(term < 0, 1, none)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (term.astype(np.int32), df[term], whole * documents, whole * words)],
                                         names=["term", "df", "documents", "words"])

    return documents.select("text").mapInArrow(count, FOUND)


def _best_documents(documents: DataFrame, shared, n: int, words: int, most: int) -> DataFrame:
    """Per task: the best documents of each item."""

    def score(batches):
        terms, weights, links = shared.value
        scanner, best = Scanner(terms), Best(most)
        term_of, item_of = links[:, np.argsort(links[0], kind="stable")]
        first = np.searchsorted(term_of, np.arange(len(terms) + 1))
        items = int(item_of.max()) + 1
        for batch in batches:
            for block in text_blocks(batch):
                ids = block.column("doc_id").to_numpy(zero_copy_only=False)
                row, term, tf, length = scanner.count(block.column("text"))
                norm = 50 + (50 * length * n) // words
                points = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * norm[row]))
                step = max(1, CELLS // items)
                for begin in range(0, len(ids), step):
                    a, b = np.searchsorted(row, [begin, begin + step])
                    each = first[term[a:b] + 1] - first[term[a:b]]
                    link = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + np.repeat(first[term[a:b]], each)
                    total = np.zeros(step * items, dtype=np.int64)
                    np.add.at(total, np.repeat(row[a:b] - begin, each) * items + item_of[link], np.repeat(points[a:b], each))
                    hit = np.flatnonzero(total)
                    best.add(hit % items, ids[begin + hit // items], total[hit])
        item, doc, score = best.trim()
        yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), pa.array(doc), pa.array(score)], names=["item", "doc_id", "score"])

    return documents.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(score, RANKED)


def search(documents: DataFrame, items: DataFrame, most: int = BEST, terms: int = TERMS) -> DataFrame:
    """The ``most`` best documents for each item: ``item_id, rank, doc_id, score``.

    ``documents(doc_id, text)`` are ranked for ``items(item_id, text)``.  Terms
    are runs of ASCII letters and digits and of any other signs outside ASCII;
    only A to Z are lower-cased.  A term that few documents have weighs more, a
    repeated one counts less each time, and long documents need more of them.
    All scores are whole numbers.  Equal scores rank by ascending ``doc_id``.

    NULL and empty texts have no terms and match nothing.  Documents without an
    id count in the statistics but are not ranked; each repeated row ranks by
    itself.  Items that share an id count as one with the terms of both; items
    without an id are ranked together under NULL.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.select(F.col("doc_id").cast("bigint"), "text")
    pairs = _terms(items).groupBy("item_id").agg(F.sort_array(F.collect_set("term")).alias("terms")).orderBy("item_id")
    found = None
    for ids, names, term_of, item_of in _groups(((x.item_id, x.terms) for x in pairs.toLocalIterator()), terms):
        counted = _document_frequencies(documents, spark.sparkContext.broadcast(names))
        counted = counted.groupBy("term").agg(*(F.sum(x).alias(x) for x in ("df", "documents", "words"))).collect()
        df = {x.term: x.df for x in counted}
        n, words = next(((x.documents, x.words) for x in counted if x.term < 0), (0, 0))
        if not words:
            break
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df.get(i, 0) + 1))) for i in range(len(names))])
        shared = spark.sparkContext.broadcast((names, weights, np.stack([term_of, item_of])))
        ranked = _best_documents(documents, shared, n, words, most)
        keys = spark.createDataFrame(list(enumerate(ids)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        ranked = written(ranked, "best-documents").join(keys, "item").drop("item")
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        found = items.select(F.lit(0).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("score"), "item_id").where("false")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
