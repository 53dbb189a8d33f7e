"""Token ids in binary shards whose chunks are split into byte planes.

Ids are gathered into chunks of ``CHUNK``.  Of a chunk, the lowest bytes of
all ids come first, then the second bytes, and so on; each such plane is
compressed with zstandard.  A shard is::

    magic | planes of chunk 0 | planes of chunk 1 | ... | footer | footer length (8 bytes) | magic

The footer is compressed too: the chunk index (offset, number
of ids and the four planes' lengths of every chunk), then every document's
id and number of ids.  A reader fetches any chunk with one ranged read.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripworks.llm.blocks import SPACES, byte_hashes, text_blocks, text_bytes
from tripworks.llm.storage import filesystem, one_by_one, write_whole, written
from tripworks.session import fresh_dir, ship_package

MAGIC = b"IDPLANE1"
CHUNK = 1 << 16
PLANES = 4
#: Distinct pieces of text whose ids a Python worker remembers at most (about 40 bytes each).
MEMO = 3 << 19
END = 2

#: A space starts a new piece when one of these bytes follows: certainly no white space.
FIRM = ~SPACES
FIRM[:0x21] = FIRM[0x7F] = False
FIRM[[0xC2, 0xE1, 0xE2, 0xE3]] = False


class PieceEncoder:
    """Encodes texts piece by piece and remembers the pieces.

    A byte-level tokenizer never joins a space to what stands before it, so
    a text may be cut before any space that a sign follows; the ids of the
    pieces, joined, are those of the whole text.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self._forget()

    def _forget(self) -> None:
        """``known`` holds the hashes of known pieces, sorted; piece i has the ``counts[i]`` ids from ``flat[begins[i]]`` on."""
        self.known, self.flat = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint32)
        self.begins, self.counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def _learn(self, kinds: np.ndarray, pieces: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        at = np.searchsorted(self.known, kinds)
        self.known, self.counts = np.insert(self.known, at, kinds), np.insert(self.counts, at, sizes)
        self.begins = np.insert(self.begins, at, len(self.flat) + np.cumsum(sizes) - sizes)
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])

    def encode(self, column: pa.Array, end: int | None = END) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block, and how many each row has; ``end`` closes every row."""
        raw, offsets = text_bytes(column)
        cut = np.zeros(len(raw) + 1, dtype=bool)
        cut[1:-2] = (raw[1:-1] == 0x20) & FIRM[raw[2:]]
        cut[offsets] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        lengths = np.diff(np.append(starts, len(raw)))
        kinds, first, which = np.unique(byte_hashes(raw, starts, lengths), return_index=True, return_inverse=True)
        if len(self.known) + len(kinds) > MEMO:
            self._forget()
        new = np.flatnonzero(~np.isin(kinds, self.known, assume_unique=True))
        if len(new):
            data, begins = raw.tobytes(), starts[first[new]]
            bounds = zip(begins.tolist(), (begins + lengths[first[new]]).tolist(), strict=True)
            self._learn(kinds[new], [data[a:b].decode() for a, b in bounds])
        slot = np.searchsorted(self.known, kinds)[which]
        begins, counts = self.begins[slot], self.counts[slot]
        upto = np.concatenate([[0], np.cumsum(counts)])
        ids = self.flat[np.repeat(begins - upto[:-1], counts) + np.arange(upto[-1])]
        bounds = upto[np.searchsorted(starts, offsets)]
        if end is not None:
            ids = np.insert(ids, bounds[1:], np.uint32(end))
            bounds = bounds + np.arange(len(bounds))
        return ids, np.diff(bounds)


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_file: str) -> PieceEncoder:
    """The encoder that all tasks of a Python worker share, so each piece is encoded once a worker."""
    return PieceEncoder(tokenizer_file)


class ShardWriter:
    """Writes ids chunk by chunk; holds one chunk and the documents' sizes."""

    def __init__(self, out):
        import zstandard

        self.out, self.pack = out, zstandard.ZstdCompressor(level=3).compress
        self.at, self.waiting, self.index, self.docs = len(MAGIC), [], [], []
        self.held = self.total = 0
        out.write(MAGIC)

    def add(self, doc_ids: np.ndarray, known: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        self.docs.append(np.stack([doc_ids, known, counts]))
        self.waiting.append(ids)
        self.held += len(ids)
        self.total += len(ids)
        while self.held >= CHUNK:
            ids = np.concatenate(self.waiting)
            self._chunk(ids[:CHUNK])
            self.waiting, self.held = [ids[CHUNK:]], len(ids) - CHUNK

    def _chunk(self, ids: np.ndarray) -> None:
        planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, PLANES).T)
        packed = [self.pack(plane.tobytes()) for plane in planes]
        self.index.append([self.at, len(ids), *map(len, packed)])
        for data in packed:
            self.out.write(data)
            self.at += len(data)

    def close(self) -> None:
        if self.held:
            self._chunk(np.concatenate(self.waiting))
        index = np.array(self.index, dtype="<i8").reshape(-1, 2 + PLANES)
        docs = np.concatenate(self.docs, axis=1).astype("<i8") if self.docs else np.zeros((3, 0), dtype="<i8")
        footer = self.pack(np.array([len(index), docs.shape[1]], dtype="<i8").tobytes() + index.tobytes() + docs.tobytes())
        self.out.write(footer + len(footer).to_bytes(8, "little") + MAGIC)


class ShardReader:
    """Random access to the chunks of a shard, and its documents."""

    def __init__(self, file):
        import zstandard

        self.file, self.unpack = file, zstandard.ZstdDecompressor().decompress
        size = file.size()
        tail = file.read_at(16, size - 16)
        if tail[8:] != MAGIC or file.read_at(8, 0) != MAGIC:
            raise ValueError("not a token shard, or cut short")
        length = int.from_bytes(tail[:8], "little")
        footer = np.frombuffer(self.unpack(file.read_at(length, size - 16 - length)), dtype="<i8")
        chunks, docs = footer[:2].tolist()
        self.index = footer[2: 2 + chunks * (2 + PLANES)].reshape(chunks, 2 + PLANES)
        self.doc_ids, self.known, self.counts = footer[2 + chunks * (2 + PLANES):].reshape(3, docs)

    def chunk(self, i: int) -> np.ndarray:
        """The ids of chunk ``i``."""
        at, count, *lengths = self.index[i].tolist()
        data, planes = self.file.read_at(sum(lengths), at), []
        for length in lengths:
            planes.append(np.frombuffer(self.unpack(data[:length]), dtype=np.uint8))
            data = data[length:]
        return np.ascontiguousarray(np.stack(planes, axis=1)).view("<u4").reshape(count)

    def documents(self) -> Iterator[tuple[int | None, int, int]]:
        """Every document's id, number of ids and their checksum, one chunk in memory at a time."""
        chunk, at, left = 0, 0, np.zeros(0, dtype="<u4")
        for doc_id, known, count in zip(self.doc_ids.tolist(), self.known.tolist(), self.counts.tolist(), strict=True):
            check, need = 0, count
            while need:
                if at == len(left):
                    left, at, chunk = self.chunk(chunk), 0, chunk + 1
                part = left[at: at + need]
                check = zlib.crc32(part.tobytes(), check)
                at += len(part)
                need -= len(part)
            yield doc_id if known else None, count, check


def write_shards(documents: DataFrame, tokenizer_file: str, folder: str, end: int | None = END) -> DataFrame:
    """Tokenize ``documents(doc_id, text)`` into shards under ``folder``, in ascending order of ``doc_id``.

    Returns the shards in order: ``shard, path, n_docs, n_tokens, start``
    (ids in all shards before).  NULL texts count as empty; rows without an
    id come first; repeated ids follow each other, ordered by text.
    """
    def run(batches):
        shard = TaskContext.get().partitionId()
        store, root = filesystem(folder)
        store.create_dir(root, recursive=True)
        path, encoder, seen = f"{root}/{shard:08d}.ids", shared_encoder(tokenizer_file), []

        def fill(out):
            writer = ShardWriter(out)
            for batch in batches:
                for block in text_blocks(batch):
                    ids, counts = encoder.encode(block.column("text"), end)
                    keys = block.column("doc_id")
                    writer.add(keys.fill_null(0).to_numpy(), keys.is_valid().to_numpy(zero_copy_only=False), ids, counts)
                    seen.append(block.num_rows)
            writer.close()
            seen.append(writer.total)

        write_whole(store, path, fill)
        yield pa.RecordBatch.from_pydict({"shard": [shard], "path": [path], "n_docs": [sum(seen[:-1])], "n_tokens": [seen[-1]]})

    ship_package(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = written(rows.mapInArrow(run, "shard bigint, path string, n_docs bigint, n_tokens bigint"), "token-shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a shard
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_shards(shards: DataFrame, folder: str) -> DataFrame:
    """Every document of the shards that :func:`write_shards` returned: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    checksum of its ids as little-endian 32-bit numbers.
    """
    def run(batches):
        store, _ = filesystem(folder)
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with store.open_input_file(path) as file:
                    reader = ShardReader(file)
                    starts = start + np.cumsum(reader.counts) - reader.counts
                    rows = list(reader.documents())
                yield pa.RecordBatch.from_arrays([
                    pa.array([x[0] for x in rows], pa.int64()), pa.array(starts, pa.int64()),
                    pa.array([x[1] for x in rows], pa.int64()), pa.array([x[2] for x in rows], pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return one_by_one(shards.select("path", "start")).mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write ``documents`` to token shards in a new shared folder and list what the shards hold."""
    folder = fresh_dir(documents.sparkSession, "llm", "token-ids")
    return read_shards(write_shards(documents, tokenizer_file, folder), folder)
