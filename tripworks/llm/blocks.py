"""Whole-column text handling for Arrow batches: word bounds and hashes without Python strings.

A block is a slice of a batch whose text stays under ``BLOCK_BYTES`` (one
longer document makes a block of its own), so the memory of a task depends
on the block and the longest document, not on the batch or the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
#: Words longer than this many bytes are hashed one by one.
LONG_WORD = 256

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
NOT_LETTERS = np.zeros(256, dtype=bool)
NOT_LETTERS[:128] = [not chr(i).isalpha() for i in range(128)]
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
ODD = np.uint64(0x9E3779B97F4A7C15)
BASE = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * ODD
    return x ^ (x >> np.uint64(32))


def text_blocks(batch: pa.RecordBatch, column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` of at most ``limit`` text bytes, or of one row."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, begin = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > begin and total + size > limit:
            yield batch.slice(begin, i - begin)
            begin, total = i, 0
        total += size
    yield batch.slice(begin)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; NULL counts as empty."""
    filled = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(filled.buffers()[1], dtype=np.int64)[filled.offset: filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0]: offsets[-1]], offsets - offsets[0]


def byte_hashes(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hashes of stretches of ``raw``, eight bytes at a time."""
    padded = np.concatenate([raw, np.zeros(8, dtype=np.uint8)])
    eights = np.ndarray(len(raw) + 1, dtype="<u8", buffer=padded.data, strides=(1,))
    out = mixed((eights[starts] & MASKS[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * ODD)
    rest, at = np.flatnonzero((lengths > 8) & (lengths <= LONG_WORD)), 8
    while len(rest):
        more = eights[starts[rest] + at] & MASKS[np.minimum(lengths[rest] - at, 8)]
        out[rest] = mixed(out[rest] * BASE + more)
        at += 8
        rest = rest[lengths[rest] > at]
    for i in np.flatnonzero(lengths > LONG_WORD):
        word = raw[starts[i]: starts[i] + lengths[i]].tobytes()
        out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return out


class Words:
    """Words of a block: byte bounds, 64-bit hashes and the first word of every row.

    ``first[i]:first[i + 1]`` are the words of row ``i``.
    """

    def __init__(self, raw: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES, stem: int | None = None):
        inside = ~separators[raw]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(raw))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        self.raw, self.starts, self.ends = raw, np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, offsets)
        lengths = self.ends - self.starts
        self.hashes = byte_hashes(raw, self.starts, np.minimum(lengths, stem) if stem else lengths)

    def __len__(self) -> int:
        return len(self.starts)

    def rows(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


class Spans:
    """Hashes of word sequences: any span of a block in constant time."""

    def __init__(self, hashes: np.ndarray):
        powers = np.full(len(hashes) + 1, BASE, dtype=np.uint64)
        powers[0] = 1
        self.powers = np.cumprod(powers)
        self.sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum(hashes * self.powers[:-1], out=self.sums[1:])
        inverse = np.full(len(hashes) + 1, pow(int(BASE), -1, 1 << 64), dtype=np.uint64)
        inverse[0] = 1
        self.inverse = np.cumprod(inverse)

    def of(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the words ``begins:ends``; equal sequences have equal hashes."""
        return mixed((self.sums[ends] - self.sums[begins]) * self.inverse[begins] + (ends - begins).astype(np.uint64))


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same bits as Spark's bigint."""
    return hashes.view(np.int64)


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An array column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
