"""Write and read web archives (WARC 1.1) as tables of record chunks.

A payload of any length travels as rows of (record, chunk number, bytes) with the
length and digest of the payload up to the end of each chunk. Writing and reading
stream these chunks, so neither holds a large record as a whole.

Each task writes archives of its own, under names that no other attempt uses, and
reports them in a manifest that Spark commits. Readers go by the manifest, so that
what a lost or repeated task left behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import filesystem, materialize, run_dir

CHUNK = 256 << 10
#: Compressed bytes after which a task begins another archive.
ARCHIVE_BYTES = 1 << 30
#: Bytes of chunks that a reader hands on at a time.
BATCH_BYTES = 8 << 20
URN = "urn:record:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunk_records(records: DataFrame, least_shared: int = 0, chunk: int = CHUNK) -> DataFrame:
    """Cut records (record_id, url, payload) into chunk rows and find repeated payloads.

    Of the records with one payload of at least `least_shared` bytes, the one with
    the smallest record_id keeps it; the others refer to that one and have a single
    chunk without data. A null payload is empty. Rows with equal ids and payloads
    are all kept as they are.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit("").cast("binary"))
    records = records.select("record_id", "url", payload.alias("payload"))
    records = records.withColumns({"payload_bytes": F.length("payload").cast("long"), "sha1": F.sha1("payload")})
    firsts = records.select("record_id", "payload_bytes", "sha1").filter(F.col("payload_bytes") >= least_shared)
    firsts = firsts.groupBy("sha1", "payload_bytes").agg(F.min("record_id").alias("first_id"))
    records = records.join(firsts, ["sha1", "payload_bytes"], "left" if least_shared else "inner")
    records = records.withColumn("refers_to", F.when(~F.col("first_id").eqNullSafe(F.col("record_id")), F.col("first_id")))
    chunks = F.when(F.col("refers_to").isNull(), F.ceil(F.col("payload_bytes") / chunk)).otherwise(1)
    return records.withColumn("chunk_no", F.explode(F.sequence(F.lit(1), F.greatest(chunks, F.lit(1))))).select(
        F.col("record_id").cast("string").alias("record_id"),
        "url",
        F.col("refers_to").cast("string").alias("refers_to"),
        "sha1",
        "payload_bytes",
        "chunk_no",
        F.when(F.col("refers_to").isNull(), F.expr(f"substring(payload, cast((chunk_no - 1) * {chunk} + 1 as int), {chunk})")).alias("data"),
    )


def _head(record_id: str | None, url: str | None, refers_to: str | None, sha1: str, size: int) -> bytes:
    """The WARC and HTTP header lines that stand before a payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to is not None else 'response'}",
        f"WARC-Record-ID: <{URN}{record_id or ''}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if refers_to is not None else size)}",
    ]
    if url is not None:
        safe = re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url)
        lines.append(f"WARC-Target-URI: {safe}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{URN}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archives(chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write chunk rows as gzipped archives, one member per record; return the committed manifest (path, records)."""

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = filesystem(folder)
        store.create_dir(root, recursive=True)
        out, path, records, left, member, digest = None, "", 0, 0, None, None

        def done() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([records], pa.int64())})

        for batch in batches:
            columns = [batch[c] for c in ("record_id", "url", "refers_to", "sha1", "payload_bytes", "chunk_no", "data")]
            for values in zip(*columns, strict=True):
                record_id, url, refers_to, sha1, size, chunk_no = (v.as_py() for v in values[:-1])
                data = values[-1].as_buffer() or b""
                if chunk_no == 1:
                    if out is not None and out.tell() >= archive_bytes:
                        yield done()
                        out = None
                    if out is None:
                        path, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(path)
                    member, digest, left = zlib.compressobj(1, wbits=31), hashlib.sha1(), 0 if refers_to is not None else size
                    out.write(member.compress(_head(record_id, url, refers_to, sha1, size)))
                digest.update(data)
                left -= len(data)
                out.write(member.compress(data))
                if left == 0:
                    if refers_to is None and digest.hexdigest() != sha1:
                        raise ValueError(f"chunks of record {record_id} are incomplete or out of order")
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
                    records += 1
        if out is not None:
            yield done()

    return materialize(chunks.mapInArrow(write, "path string, records bigint"))


class _Gunzip:
    """Reads a gzip file of many members in bounded pieces."""

    def __init__(self, raw: BinaryIO) -> None:
        self.raw, self.member, self.held = raw, zlib.decompressobj(31), b""

    def _more(self) -> bool:
        data = self.member.unconsumed_tail
        if self.member.eof:
            data, self.member = self.member.unused_data, zlib.decompressobj(31)
        data = data or self.raw.read(CHUNK)
        if data:
            self.held += self.member.decompress(data, CHUNK)
        return bool(data)

    def read(self, most: int) -> bytes:
        """At least one byte and at most `most`; nothing at the end."""
        while not self.held and self._more():
            pass
        data, self.held = self.held[:most], self.held[most:]
        return data

    def exactly(self, n: int) -> bytes:
        parts = []
        while n and (part := self.read(n)):
            parts.append(part)
            n -= len(part)
        if n:
            raise EOFError("the archive ends within a record")
        return b"".join(parts)

    def headers(self) -> dict[str, str]:
        """The header lines up to the next empty line, by lower-case name; none at the end."""
        while b"\r\n\r\n" not in self.held:
            if not self._more():
                if self.held:
                    raise EOFError("the archive ends within a header")
                return {}
        head, _, self.held = self.held.partition(b"\r\n\r\n")
        lines = head.decode().split("\r\n")
        return {"": lines[0]} | {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}


def _record_chunks(raw: BinaryIO, chunk: int) -> Iterator[tuple]:
    """(record_id, record_type, refers_to, chunk_no, data, payload_bytes, payload_digest, last) for each chunk."""
    archive = _Gunzip(raw)
    while warc := archive.headers():
        record_id = warc["warc-record-id"][1 + len(URN) : -1]
        kind = warc["warc-type"]
        http = archive.headers()
        size = int(http["content-length"])
        if kind == "revisit":
            refers_to, digest = warc["warc-refers-to"][1 + len(URN) : -1], warc["warc-payload-digest"].removeprefix("sha1:")
            yield record_id, kind, refers_to, 1, b"", size, digest, True
        else:
            digest, read, number = hashlib.sha1(), 0, 0
            while read < size or not number:
                data = archive.exactly(min(chunk, size - read))
                digest.update(data)
                read, number = read + len(data), number + 1
                so_far = base64.b32encode(digest.digest()).decode()
                yield record_id, kind, None, number, data, read, so_far, read == size
            if so_far != warc["warc-payload-digest"].removeprefix("sha1:"):
                raise ValueError(f"record {record_id} doesn't match its digest")
        archive.exactly(4)


def read_archives(manifest: DataFrame, folder: str, with_data: bool = True, chunk: int = CHUNK) -> DataFrame:
    """Read archives as chunk rows; payload_bytes and payload_digest cover the payload up to the chunk's end.

    Revisits have one row with the length and digest of the payload they refer to.
    Without data the payloads are read and checked, but not passed on.
    """
    schema = pa.schema(
        [("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("chunk_no", pa.int64())]
        + [("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_())]
    )

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = filesystem(folder)
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            with store.open_input_stream(path) as raw:
                rows, size = [], 0
                for row in _record_chunks(raw, chunk):
                    rows.append(row if with_data else (*row[:4], None, *row[5:]))
                    size += 200 + len(row[4]) * with_data
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    types = "record_id string, record_type string, refers_to string, chunk_no bigint, data binary, payload_bytes bigint, payload_digest string, last boolean"
    return manifest.repartition(max(1, manifest.count()), "path").mapInArrow(read, types)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the html of every page, then list the records that the archives hold."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    out = run_dir(spark, "page_archive", folder)
    records = pages.select(F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload"))
    manifest = write_archives(chunk_records(records), out)
    kind = pages.schema["page_id"].dataType
    return (
        read_archives(manifest, out, with_data=False)
        .filter("last")
        .select(
            F.when(F.col("record_id") != "", F.col("record_id")).cast(kind).alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            F.col("refers_to").cast(kind).alias("refers_to"),
        )
    )
