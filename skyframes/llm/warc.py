"""WARC archives: writing pages as records, and a splittable reader for compressed archives.

Every record is a gzip member of its own, so an archive can be read from any record on.
A reading task gets a byte range, looks for the gzip magic number from its start, takes the
first place that decodes to a WARC header, and reads on until a record starts past its end.
Files are opened through Arrow's file systems, so archives can lie on any shared storage.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframes.llm import tables, textbytes
from skyframes.session import fresh_path, ship_package

MAGIC = b"\x1f\x8b\x08"
BLOCK = 1 << 18
SPLIT_BYTES = 32 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary, record_id string")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One compressed record; a revisit of ``original`` (if given) holds the HTTP header only."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if original is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: {_id(page_id)}",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if original is not None:
        lines += [f"WARC-Refers-To: {_id(original)}", f"WARC-Profile: {REVISIT}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add ``original``: for a page whose payload a page with a larger id also has, the largest such id.

    ``pages`` has page_id, url and payload (binary). Rows that share the largest id all count as
    the original, and so does a page without id whose payload no page with an id has.
    """
    keyed = pages.withColumn("sha", F.sha1("payload"))
    shared = keyed.groupBy("sha").agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1").drop("n")
    return keyed.join(shared, "sha", "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last")).alias("original"))


def write(pages: DataFrame, folder: str) -> DataFrame:
    """Write one archive per partition into ``folder``; returns path and size of each file.

    The list is a stored table. A task that runs twice writes two files, of which the list
    names one, so readers go by the list.
    """
    storage, root = fs.FileSystem.from_uri(folder)
    storage.create_dir(root, recursive=True)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    ship_package(pages.sparkSession)

    def run(batches):
        storage, root = fs.FileSystem.from_uri(folder)
        name, size = f"pages-{uuid4().hex}.warc.gz", 0
        with storage.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in textbytes.pieces(batches, "payload"):
                for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "original"))):
                    size += out.write(record(*row, date))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size]})

    return tables.stored(mark_revisits(pages).mapInArrow(run, "path string, size long"), "archives")


class _Source:
    """Buffered reading from a place in a file."""

    def __init__(self, file, at: int):
        self.file, self.at, self.data = file, at, b""
        file.seek(at)

    def more(self) -> bool:
        self.data += (new := self.file.read(BLOCK))
        return bool(new)

    def skip(self, n: int) -> None:
        self.data, self.at = self.data[n:], self.at + n


def _member(source: _Source, header_only: bool = False) -> bytes | None:
    """The decoded gzip member at the source's place, which moves past it; None if none starts there."""
    unpack, out, used = zlib.decompressobj(31), [], 0
    try:
        while not unpack.eof:
            if used == len(source.data) and not source.more():
                return None
            out.append(unpack.decompress(source.data[used:], 8 if header_only else 0))  # damage further on is no matter yet
            used = len(source.data)
            if header_only and sum(map(len, out)) >= 8:
                return b"".join(out)
            if not header_only:
                source.skip(used - len(unpack.unused_data))
                used = 0
    except zlib.error:
        return None
    return b"".join(out)


def _first(source: _Source, end: int) -> bool:
    """Move to the first record that starts before ``end``."""
    while source.at < end:
        at = source.data.find(MAGIC)
        if at < 0:
            source.skip(max(0, len(source.data) - len(MAGIC) + 1))
            if not source.more():
                return False
            continue
        source.skip(at)
        if source.at < end and (_member(source, header_only=True) or b"").startswith(b"WARC/1."):
            return True
        source.skip(1)
    return False


def _fields(head: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}


def _page(reference: str | None) -> int | None:
    """The page id in a record id that this module wrote; null for records of other archives."""
    number = (reference or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdecimal() else None


def parse(raw: bytes) -> tuple:
    """A decoded record as a row of the reader's table; a stored payload's digest is computed anew.

    Records other than responses and revisits have their whole block as payload.
    """
    head, _, block = raw.partition(b"\r\n\r\n")
    warc = _fields(head)
    kind, block = warc.get("warc-type"), block[:int(warc.get("content-length", len(block)))]
    http, _, payload = block.partition(b"\r\n\r\n") if kind in ("response", "revisit") else (b"", b"", block)
    revisit = kind == "revisit"
    stored = warc.get("warc-payload-digest")
    return (_page(warc.get("warc-record-id")), warc.get("warc-target-uri"), kind, _page(warc.get("warc-refers-to")),
            int(_fields(http).get("content-length", 0)) if revisit else len(payload),
            (stored and stored.removeprefix("sha1:")) if revisit else digest(payload), None if revisit else payload, warc.get("warc-record-id"))


def records(path: str, begin: int, end: int) -> Iterator[tuple]:
    """The records that start in the byte range [begin, end) of an archive.

    A record that does not decode is reported as ``damaged``, with its place as record id, and reading goes on
    with the next sound one.
    """
    storage, name = fs.FileSystem.from_uri(path)
    with storage.open_input_file(name) as file:
        source = _Source(file, begin)
        found = _first(source, end)
        while found and source.at < end:
            at = source.at
            raw = _member(source)
            if raw is not None:
                yield parse(raw)
                continue
            if source.at > at or source.data:
                yield None, None, "damaged", None, 0, None, None, f"{path}@{at}"
            source.skip(1)
            found = _first(source, end)


def read(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives listed in ``files`` (path, size), read in byte ranges."""
    splits = files.where("size > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(
        split_bytes).cast("long"))).alias("begin"))
    ship_package(files.sparkSession)

    def run(batches):
        for batch in batches:
            for path, begin in zip(batch.column("path").to_pylist(), batch.column("begin").to_pylist()):
                rows, held = [], 0
                for row in records(path, begin, begin + split_bytes):
                    rows.append(row)
                    held += row[4]
                    if held > textbytes.PIECE_BYTES or len(rows) == 5000:
                        yield _table(rows)
                        rows, held = [], 0
                if rows:
                    yield _table(rows)

    return splits.repartition(max(1, splits.count())).mapInArrow(run, RECORD)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.string())
    names = [f.split()[0] for f in RECORD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)], names)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back and return each record's type, size and digest.

    A page without html has an empty payload.
    """
    pages = tables.read(spark, root, "pages").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    files = write(pages, fresh_path(spark, "warc"))
    return read(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
