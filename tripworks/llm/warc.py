"""WARC archives: one gzip member a record, read back in sequence with every digest checked."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripworks.llm.storage import filesystem, one_by_one, write_whole, written
from tripworks.session import fresh_dir, ship_package

VERSION = "WARC/1.1"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads under this size are always stored.
LEAST_REVISIT = 100
READ = 1 << 20
ROWS = 2000


def record(page: dict) -> bytes:
    """One page as a gzip member: WARC headers, the payload and two line ends."""
    payload = (page["html"] or "").encode()
    digest, block = hashlib.sha256(payload).digest(), b"" if page["refers_to"] is not None else payload
    headers = {
        "WARC-Type": "response" if page["refers_to"] is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, 'page:' + str(page['page_id']))}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join((page["url"] or "").split()) or "about:blank",
        "WARC-Payload-Digest": "sha256:" + base64.b32encode(digest).decode(),
        "WARC-Block-Digest": "sha256:" + base64.b32encode(hashlib.sha256(block).digest()).decode(),
        "Payload-Length": len(payload),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = page["page_id"]
    if page["refers_to"] is not None:
        headers |= {"WARC-Profile": PROFILE, "Refers-To-Page": page["refers_to"]}
    head = VERSION + "\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 4, mtime=0)


def members(file) -> Iterator[bytes]:
    """The gzip members of a stream one by one, decompressed; reads READ bytes at a time."""
    data = file.read(READ)
    while data:
        unpack, parts = zlib.decompressobj(wbits=31), []
        while not unpack.eof:
            if not data:
                raise ValueError("archive cut short")
            parts.append(unpack.decompress(data))
            data = unpack.unused_data if unpack.eof else file.read(READ)
        yield b"".join(parts)
        data = data or file.read(READ)


def read_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record; raises ValueError where framing or a digest is wrong."""
    for member in members(file):
        head, _, rest = member.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        length = int(headers["Content-Length"])
        block = rest[:length]
        if version != VERSION or len(block) != length or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"bad framing in record {headers.get('WARC-Record-ID')}")
        names = ["WARC-Block-Digest"] + ["WARC-Payload-Digest"] * (headers["WARC-Type"] == "response")
        if any(headers[x].partition(":")[2] != base64.b32encode(hashlib.sha256(block).digest()).decode() for x in names):
            raise ValueError(f"wrong digest in record {headers['WARC-Record-ID']}")
        yield headers, block


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, html`` and ``refers_to``: the smallest page with the same payload, if it is another one.

    Payloads under LEAST_REVISIT bytes refer to none.  Of repeated rows of
    the first page, all are responses.
    """
    rows = pages.select(F.col("page_id").cast("bigint"), "url", "html")
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    keyed = rows.withColumn("digest", F.when(F.length(payload) >= LEAST_REVISIT, F.sha2(payload, 256)))
    ids = keyed.select("page_id", "digest").where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    first = written(ids, "repeated-pages").select(F.col("digest").alias("d"), "first")
    return keyed.join(first, keyed.digest == first.d, "left").select(
        "page_id", "url", "html", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as ``.warc.gz`` files, one for each task; returns ``path, n_records``."""
    def run(batches):
        store, root = filesystem(folder)
        store.create_dir(root, recursive=True)
        path, count = f"{root}/{TaskContext.get().partitionId():08d}.warc.gz", 0

        def fill(out):
            nonlocal count
            for batch in batches:
                for i in range(batch.num_rows):
                    out.write(record(batch.slice(i, 1).to_pylist()[0]))
                    count += 1

        write_whole(store, path, fill)
        yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [count]})

    ship_package(pages.sparkSession)
    return written(with_revisits(pages).mapInArrow(run, "path string, n_records bigint"), "archives")


PAGES = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
         "payload_digest string, payload binary")


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the files in ``archives(path)``, a file for each task.

    A revisit has the size and digest of the payload it refers to and no
    ``payload``; ``payloads=False`` leaves the column NULL for all.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    number = lambda text: None if text is None else int(text)

    def run(batches):
        store, _ = filesystem(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as file:
                    for headers, block in read_records(file):
                        digest = base64.b32decode(headers["WARC-Payload-Digest"].partition(":")[2]).hex()
                        revisit = headers["WARC-Type"] == "revisit"
                        rows.append((number(headers.get("Page-ID")), headers["WARC-Target-URI"], headers["WARC-Type"],
                                     number(headers.get("Refers-To-Page")), int(headers["Payload-Length"]), digest,
                                     None if revisit or not payloads else block))
                        held += len(block) * payloads
                        if len(rows) >= ROWS or held >= 8 * READ:
                            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    ship_package(archives.sparkSession)
    return one_by_one(archives.select("path")).mapInArrow(run, PAGES)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in a new shared folder and list what the archives hold.

    NULL html is an empty payload; a NULL ``page_id`` stays NULL.
    """
    folder = fresh_dir(pages.sparkSession, "llm", "warc")
    return read_archives(write_archives(pages, folder), folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
