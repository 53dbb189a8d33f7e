"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter n-gram is bound from
the vectors of its letters, each rotated by its place, and multiplied; the
sum of a text's n-grams is the text's vector, the sum over the texts of one
language that language's prototype.  A text gets the language whose prototype
has the greatest cosine with its vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks.llm.blocks import text_blocks
from tripworks.session import ship_package

DIMENSIONS = 1024
GRAM = 3
#: Texts that teach one language, about.
TRAIN_PER_LANGUAGE = 2000
#: Letters handled at once; a longer text is summed up over several pieces.
PIECE = 1 << 20
UNKNOWN = "und"


def letter_vector(code: int, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The random vector of a code point, the same in every process."""
    return np.random.default_rng(code).integers(0, 2, dimensions, dtype=np.int8) * 2 - 1

#: n-grams whose vectors are held at once, and numbers in a table of texts by n-grams.
GRAMS = 1 << 13
CELLS = 1 << 22


class Encoder:
    """Text vectors; keeps the vectors of the letters it has met."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.letters = np.zeros((1, dimensions), dtype=np.int8)
        self.letters[0] = letter_vector(0x20, dimensions)
        self.index = np.full(0x110000, -1, dtype=np.int32)

    def ranks(self, codes: np.ndarray) -> np.ndarray:
        """Numbers of the letters in ``codes``; 0 for whatever is no letter."""
        found = self.index[codes]
        if (found < 0).any():
            for code in np.unique(codes[found < 0]).tolist():
                self.index[code] = len(self.letters) if chr(code).isalpha() else 0
                if self.index[code]:
                    self.letters = np.vstack([self.letters, letter_vector(code, self.dimensions)])
            found = self.index[codes]
        return found

    def grams(self, codes: np.ndarray) -> np.ndarray:
        """Vectors of n-grams given as numbers of base ``len(self.letters)``."""
        out = np.ones((len(codes), self.dimensions), dtype=np.int8)
        for place in range(GRAM):
            codes, letter = np.divmod(codes, len(self.letters))
            out *= np.roll(self.letters[letter], place, axis=1)
        return out.astype(np.float32)

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """A vector for each text, and how many letters it has."""
        # between blanks, so that every letter is in the middle of an n-gram, also in texts of one letter
        lowered = [f" {x} " for x in pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()]
        sizes = np.array([len(x) for x in lowered], dtype=np.int64)
        codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        rows = np.repeat(np.arange(len(lowered)), sizes)
        out = np.zeros((len(lowered), self.dimensions), dtype=np.float32)
        letters = np.zeros(len(lowered), dtype=np.int64)
        for start in range(0, len(codes), PIECE):
            piece = slice(start, start + PIECE + GRAM - 1)
            found, row = self.ranks(codes[piece]).astype(np.int64), rows[piece]
            own = min(PIECE, len(found))
            letters += np.bincount(row[:own][found[:own] > 0], minlength=len(lowered))
            count = len(found) - GRAM + 1
            if count < 1:
                continue
            gram = np.zeros(count, dtype=np.int64)
            for place in range(GRAM):
                gram = gram * len(self.letters) + found[place: place + count]
            # n-grams within one text that hold a letter; runs of other signs say nothing
            good = (row[:count] == row[GRAM - 1:]) & (found[1: count + 1] > 0)
            kinds, column = np.unique(gram[good], return_inverse=True)
            first, last = int(row[0]), int(row[-1]) + 1
            cells, wide = row[:count][good] - first, max(1, min(GRAMS, CELLS // (last - first)))
            for begin in range(0, len(kinds), wide):
                some = kinds[begin: begin + wide]
                own = (column >= begin) & (column < begin + wide) if len(some) < len(kinds) else slice(None)
                counts = np.bincount(cells[own] * len(some) + column[own] - begin, minlength=(last - first) * len(some))
                out[first:last] += counts.reshape(last - first, len(some)).astype(np.float32) @ self.grams(some)
        return out, letters


def learn(documents: DataFrame, per_language: int = TRAIN_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """A prototype of length 1 for each language of ``documents(doc_id, text, lang)``.

    Learns from about ``per_language`` texts of each language, chosen by a
    hash of ``doc_id``; rows without ``lang`` or text are left out.
    """
    labelled = documents.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sums = Encoder(), {}
        for batch in batches:
            for block in text_blocks(batch):
                found, _ = encoder.vectors(block.column("text"))
                found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1)
                for lang, vector in zip(block.column("lang").to_pylist(), found, strict=True):
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums)), pa.array([x.tolist() for x in sums.values()], pa.list_(pa.float64()))], ["lang", "vector"])

    ship_package(documents.sparkSession)
    parts = chosen.select("text", "lang").mapInArrow(run, "lang string, vector array<double>")
    total = parts.select("lang", F.posexplode("vector").alias("at", "x")).groupBy("lang", "at").agg(F.sum("x").alias("x"))
    out: dict[str, np.ndarray] = {}
    for row in total.collect():  # DIMENSIONS rows a language
        out.setdefault(row["lang"], np.zeros(DIMENSIONS, dtype=np.float32))[row["at"]] = row["x"]
    return {lang: x / max(float(np.linalg.norm(x)), 1e-9) for lang, x in sorted(out.items())}


def identify(documents: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the cosine with that language's prototype.

    A text that is NULL or has no letter gets ``und`` and 0, as does every
    text when no language was learned.  Ties go to the first language in
    alphabetical order.  Columns of these two names are replaced; all others
    are kept.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[x] for x in names], dtype=np.float32).reshape(len(names), DIMENSIONS)
    kept = documents.drop("lang_pred", "score")
    schema = kept.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder()
        for batch in batches:
            for block in text_blocks(batch):
                found, letters = encoder.vectors(block.column("text"))
                if names:
                    near = found @ matrix.T / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
                    best = near.argmax(axis=1)
                    score = np.where(letters > 0, np.clip(near[np.arange(len(best)), best], 0, 1), 0.0)
                    langs = [names[i] if n else UNKNOWN for i, n in zip(best.tolist(), letters.tolist(), strict=True)]
                else:
                    score, langs = np.zeros(len(letters)), [UNKNOWN] * len(letters)
                yield pa.RecordBatch.from_arrays(
                    [*block.columns, pa.array(langs, pa.string()), pa.array(score, pa.float64())],
                    [*block.schema.names, "lang_pred", "score"])

    ship_package(documents.sparkSession)
    return kept.mapInArrow(run, schema)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))
