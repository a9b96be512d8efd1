"""Web archives (WARC 1.1): pages written as gzipped records, and a sequential reader.

Each task writes its pages to archive files of its own and reports them; only
archives reported by tasks that finished are ever read, so an attempt that dies
leaves a file that nothing refers to.  Every record is one gzip member.  The
reader inflates an archive piece by piece, frames records by ``Content-Length``
and verifies their digests, holding one record at a time.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.lake import Lake

ARCHIVE_BYTES = 1 << 30
CHUNK = 1 << 16
BATCH_BYTES = 16 << 20
# Shorter payloads are stored each time: a revisit record would not be smaller.
LEAST_REVISITED = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("page_id long, record_type string, url string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")
RECORD_FIELDS = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()),
                           ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                           ("payload_digest", pa.string()), ("payload", pa.binary())])


def _digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> bytes:
    """One record as a gzip member: a response, or a revisit that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _urn(page_id),
            "WARC-Date": captured, "Content-Type": "application/http;msgtype=response",
            "WARC-Payload-Digest": f"sha256:{_digest(payload)}", "WARC-Block-Digest": f"sha256:{_digest(block)}",
            "Content-Length": len(block)}
    if url is not None:
        # Control characters and spaces would break the header line.
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _urn(refers_to)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    packer = zlib.compressobj(wbits=31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The inflated gzip members of a stream, one at a time."""
    data = stream.read(CHUNK)
    while data:
        inflater, parts = zlib.decompressobj(wbits=31), []
        while not inflater.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(inflater.decompress(data))
            data = inflater.unused_data if inflater.eof else stream.read(CHUNK)
        yield b"".join(parts)
        data = data or stream.read(CHUNK)


def _fields(head: bytes) -> dict[str, str]:
    return {name.strip().lower(): value.strip()
            for name, _, value in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def parse(member: bytes) -> dict:
    """The record's values, named as in ``RECORD_FIELDS``; a wrong length or digest is an error."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = int(fields["content-length"])
    block = rest[:length]
    if not head.startswith(b"WARC/") or len(block) != length or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('warc-record-id')} is not framed by its length")
    http, _, payload = block.partition(b"\r\n\r\n")
    response = fields["warc-type"] == "response"
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    if f"sha256:{_digest(block)}" != fields["warc-block-digest"] or response and _digest(payload) != digest:
        raise ValueError(f"record {fields.get('warc-record-id')} does not match its digest")
    return {"page_id": _page_of(fields["warc-record-id"]), "record_type": fields["warc-type"],
            "url": fields.get("warc-target-uri"), "refers_to": _page_of(fields.get("warc-refers-to")),
            "payload_bytes": int(_fields(http)["content-length"]), "payload_digest": digest,
            "payload": payload if response else None}


def write_archives(pages: DataFrame, lake: Lake, page_id: str = "page_id", url: str = "url", html: str = "html",
                   captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row and return the archives' ``path`` and number of ``records``.

    The payload is the page's text in UTF-8 (null: empty).  Of equal payloads of
    at least ``LEAST_REVISITED`` bytes the page with the smallest id is stored and
    the others refer to it.  Rows that repeat the smallest id are all stored;
    a page without id is never referred to.
    """
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(html, F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    repeated = (rows.where(F.octet_length("payload") >= LEAST_REVISITED).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
                .where("copies > 1 and first is not null").select("digest", "first"))
    rows = rows.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", F.expr("if(first <=> page_id, null, first)").alias("refers_to"))
    folder = lake.path("archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        task = TaskContext.get()
        name, out, done = f"{task.partitionId():06d}-{task.taskAttemptId()}", None, []
        for row in (row for batch in batches for row in batch.to_pylist()):
            if out is None or out.tell() >= ARCHIVE_BYTES:
                if out:
                    out.close()
                path = f"{name}-{len(done):04d}.warc.gz"
                out = store.open_output_stream(f"{root}/{path}", compression=None)
                done.append({"path": f"{folder}/{path}", "records": 0})
            out.write(record(row["page_id"], row["url"], row["payload"], row["refers_to"], captured))
            done[-1]["records"] += 1
        if out:
            out.close()
        yield pa.RecordBatch.from_pylist(done, pa.schema([("path", pa.string()), ("records", pa.int64())]))

    return lake.replace(rows.mapInArrow(write, "path string, records long"), "archive_list")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives at ``path``; a revisit has the payload's length and digest, not its bytes."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            store, place = fs.FileSystem.from_uri(path)
            with store.open_input_stream(place, compression=None) as stream:
                found, size = [], 0
                for member in members(stream):
                    found.append(parse(member))
                    size += len(member)
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(found, RECORD_FIELDS)
                        found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, RECORD_FIELDS)
    # Their list is a few bytes long, which Spark would give to a single task.
    return archives.select("path").repartition(max(archives.count(), 1)).mapInArrow(read, RECORD_SCHEMA)
