"""Large capture files read in pieces by several tasks at once.

A classic pcap file has no marks between its records: each record's header gives the
position of the next. So a task that starts within a file first guesses where a record
begins, from a series of plausible headers, and notes where its last record ends. Each
piece must begin where the one before it ended; pieces guessed wrong are walked again from
there, until all agree. The first piece's beginning is known, so the result is that of
reading the file from its start, wherever it is cut.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.operators.joins import broadcast_if_small
from flowlens.session import filesystem, materialize
from flowlens.sources import capture as CAP

PIECE_BYTES = 64 << 20
#: Headers in a row that must look right for a guess.
SERIES = 8
#: Longest record that a guess expects; longer ones are found by the second walk.
LIKELY_BYTES = 1 << 18

#: Adds `data`, the file's bytes from `start` up to `stop`, to rows with `path`, `start` and `stop`.
Reader = Callable[[DataFrame], DataFrame]

SECONDS = pa.list_(pa.struct({"second": pa.timestamp("us"), "packets": pa.int64(), "first_byte": pa.int64(), "end_byte": pa.int64()}))
WALK_SCHEMA = (
    "path string, start bigint, entry bigint, exit bigint, records bigint, "
    "seconds array<struct<second: timestamp_ntz, packets: bigint, first_byte: bigint, end_byte: bigint>>"
)
WALK_ARROW = pa.schema(
    {"path": pa.string(), "start": pa.int64(), "entry": pa.int64(), "exit": pa.int64(), "records": pa.int64(), "seconds": SECONDS}
)


def in_table(files: DataFrame) -> Reader:
    """Reads files whose whole content is a value in a table. Pieces of large files are spread over tasks."""

    def read(ranges: DataFrame) -> DataFrame:
        found = files.select("path", "content").join(broadcast_if_small(ranges), "path")
        data = F.substring("content", F.col("start").cast("int") + 1, (F.col("stop") - F.col("start")).cast("int"))
        whole = F.octet_length("content") <= F.col("stop") - F.col("start")
        read = found.select(*ranges.columns, data.alias("data"), whole.alias("whole"))
        return read.filter("whole").union(read.filter("not whole").repartition("path", "start")).drop("whole")

    return read


def in_folder(ranges: DataFrame) -> DataFrame:
    """Reads files where they lie. Each task opens its own ranges, so files may be of any size."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                path, start, stop = (batch[c][i].as_py() for c in ("path", "start", "stop"))
                store, inside = filesystem(path)
                with store.open_input_file(inside) as file:
                    file.seek(start)
                    data = pa.array([file.read(stop - start)], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, data], [*batch.schema.names, "data"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranges.schema)
    return ranges.repartition("path", "start").mapInArrow(read, f"{schema}, data binary")


def guess_entry(data: memoryview, start: int, fmt: str, limit: int) -> int | None:
    """Where the first record seems to begin in `data`, which lies at `start` of its file.

    `limit` is the number of fractions in a second.
    """
    size = len(data) - CAP.RECORD_HEADER_BYTES + 1
    for block in range(0, size, LIKELY_BYTES):
        here = min(LIKELY_BYTES, size - block)
        _, fraction, stored, original = (
            np.ndarray((here,), f"{fmt}u4", data, block + at, (1,)) for at in range(0, CAP.RECORD_HEADER_BYTES, 4)
        )
        likely = (fraction < limit) & (stored > 0) & (stored <= LIKELY_BYTES) & (stored <= original) & (original <= LIKELY_BYTES)
        for first in np.flatnonzero(likely):
            at, series, before = block + int(first), 0, None
            while at < size and series < SERIES:
                second, fraction, stored, original = struct.unpack_from(f"{fmt}IIII", data, at)
                near = before is None or abs(second - before) <= 86_400
                if not (near and fraction < limit and 0 < stored <= original <= LIKELY_BYTES):
                    break
                at, series, before = at + CAP.RECORD_HEADER_BYTES + stored, series + 1, second
            else:
                return start + block + int(first)
    return None


def _walk_piece(data: memoryview, header: bytes, start: int, end: int, length: int, entry: int | None) -> tuple:
    """Entry, exit, number of records and their seconds, for the records whose headers begin in [start, end)."""
    _, unit, fmt, _, _ = CAP._header(header)
    if entry is None:
        entry = guess_entry(data, start, fmt, 10**9 if unit == "ns" else 10**6)
        if entry is None:
            return None, None, 0, []
    at, records, seconds = entry, 0, {}
    while at < end:
        if at + CAP.RECORD_HEADER_BYTES > length:
            at = length
            break
        second, fraction, stored, _ = struct.unpack_from(f"{fmt}IIII", data, at - start)
        after = at + CAP.RECORD_HEADER_BYTES + stored
        if after <= length:
            records += 1
            second += (fraction // 1000 if unit == "ns" else fraction) // 1_000_000
            seen = seconds.get(second)
            if seen is None:
                seconds[second] = [1, at, after]
            else:
                seen[0] += 1
                seen[2] = after
        at = after
    return entry, at, records, [(s * 1_000_000, *about) for s, about in seconds.items()]


def _walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for i in range(len(batch)):
            path, start, end, length, header, entry = (batch[c][i].as_py() for c in ("path", "start", "end", "length", "header", "entry"))
            data = memoryview(batch["data"][i].as_buffer())
            entry, after, records, seconds = _walk_piece(data, header, start, end, length, entry)
            seconds = [dict(zip(("second", "packets", "first_byte", "end_byte"), s)) for s in seconds]
            rows.append((path, start, entry, after, records, seconds))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), WALK_ARROW.types)], schema=WALK_ARROW)


def walk_pieces(sizes: DataFrame, read: Reader, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """The pieces of all supported files, with their first record (entry), the end of their last one (exit) and their seconds.

    `sizes` has the path and length of each file. `header`, `length` and `end` of each piece are returned too.
    """
    heads = read(sizes.select("path", "length", F.lit(0).cast("long").alias("start"), F.least("length", F.lit(CAP.HEADER_BYTES)).alias("stop")))
    heads = heads.filter(CAP.reject_reason(F.col("data")).isNull()).select("path", "length", F.col("data").alias("header"))
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(piece_bytes).cast("long"))
    pieces = heads.select("*", F.explode(starts).alias("start")).withColumn("end", F.least("length", F.col("start") + piece_bytes))
    # A header that begins at the end of a piece reaches into the next one.
    pieces = materialize(pieces.withColumn("stop", F.least("length", F.col("end") + CAP.RECORD_HEADER_BYTES - 1)))

    entry = F.when(F.col("start") == 0, CAP.HEADER_BYTES).cast("long")
    walks = materialize(read(pieces.withColumn("entry", entry)).mapInArrow(_walk, WALK_SCHEMA))
    before = F.lag("exit").over(Window.partitionBy("path").orderBy("start"))
    while True:
        # One small row for each piece. Every turn settles at least one more piece of each file, and mostly all.
        wrong = walks.select("path", "start", "entry", before.alias("right")).filter("right is not null and not entry <=> right")
        wrong = materialize(wrong.select("path", "start", F.col("right").alias("entry")))
        if wrong.isEmpty():
            return walks.join(pieces.drop("stop"), ["path", "start"])
        again = read(pieces.join(broadcast_if_small(wrong), ["path", "start"])).mapInArrow(_walk, WALK_SCHEMA)
        walks = materialize(walks.join(broadcast_if_small(wrong.drop("entry")), ["path", "start"], "left_anti").union(again))


def index_seconds(pieces: DataFrame) -> DataFrame:
    """One row per file and second with records: how many, and the bytes from the first to the last of them."""
    seconds = pieces.select("path", F.inline("seconds")).groupBy("path", "second")
    seconds = seconds.agg(F.sum("packets").alias("packets"), F.min("first_byte").alias("first_byte"), F.max("end_byte").alias("end_byte"))
    return seconds.select("path", CAP.capture_id_of(F.col("path")).alias("capture_id"), "second", "packets", "first_byte", "end_byte")


def capture_index(files: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """The seconds of all supported files of a binary file table, and where their records lie."""
    sizes = files.filter("content is not null").select("path", F.octet_length("content").cast("long").alias("length"))
    return index_seconds(walk_pieces(sizes, in_table(files), piece_bytes))


def _cut_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def records() -> Iterator[tuple]:
        for batch in batches:
            for i in range(len(batch)):
                path, header, number = (batch[c][i].as_py() for c in ("path", "header", "earlier"))
                yield from CAP.records_of(path, header, memoryview(batch["data"][i].as_buffer()), 0, number + 1)

    return CAP.record_batches(records(), CAP.RECORD_ARROW)


def decode_pieces(pieces: DataFrame, read: Reader) -> DataFrame:
    """The decoded records of walked pieces, as :func:`flowlens.sources.capture.decode_captures` gives those of whole files."""
    earlier = F.sum("records").over(Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    ranges = pieces.select("path", "header", "records", F.coalesce(earlier, F.lit(0)).alias("earlier"), "entry", F.least("exit", "length").alias("stop"))
    ranges = ranges.filter("records > 0").select("path", "header", "earlier", F.col("entry").alias("start"), "stop")
    return CAP.decode_frames(read(ranges).mapInArrow(_cut_records, CAP.RECORD_SCHEMA))


def file_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Path and length of the files below a folder; their contents aren't read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")


def scan_folder(spark: SparkSession, folder: str, out_root: str, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Decode and land the captures below a folder, as `capture_scan` does, with files of any size."""
    sizes = file_sizes(spark, folder)
    heads = in_folder(sizes.select("path", F.lit(0).cast("long").alias("start"), F.least("length", F.lit(CAP.HEADER_BYTES)).alias("stop")))
    CAP.rejected_files(heads.withColumnRenamed("data", "content")).write.parquet(f"{out_root}/rejected")
    pieces = materialize(walk_pieces(sizes, in_folder, piece_bytes))
    CAP.land_records(decode_pieces(pieces, in_folder), out_root)
    return CAP.landed_packets(spark, out_root).select(*CAP.SCAN_COLUMNS)
