"""Deal documents out to shards of equal size, each holding one stretch of the key order.

A sample of keys, drawn in proportion to size, gives boundaries between many small
ranges. Their true sizes are then summed up; ranges that turn out overfull get more
boundaries from a denser sample of their own rows. Neighbouring ranges fill up one
shard after the other.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Ranges for each shard: a shard is off by half a range at most, unless one row is larger.
RANGES = 100
#: Sampled keys for each range.
SAMPLES = 8
#: How far over the mean a range may be, and how often overfull ones are divided.
OVERFULL, TURNS = 2.0, 4
#: Bytes that a row takes besides its text.
ROW_BYTES = 8


def sort_key(doc_id: Column, kind: str, text: Column) -> Column:
    """Bytes in the order of doc_id, null first; rows of one doc_id are told apart by their text."""
    if kind in ("tinyint", "smallint", "int", "bigint"):
        doc_id = F.lpad(F.hex(doc_id.cast("long").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    known = F.concat(F.lit("1"), doc_id.cast("string"), F.lit(" "), F.lpad(F.hex(F.xxhash64(text)), 16, "0"))
    return F.coalesce(known, F.concat(F.lit("0"), F.lpad(F.hex(F.xxhash64(text)), 16, "0"))).cast("binary")


def _range_of(bounds: list[bytes]):
    """The number of the range that a key is in; a boundary is the last key of its range."""
    places = np.array(bounds or [b""], dtype="S")

    @F.pandas_udf("int")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            found = np.searchsorted(places, np.array([bytes(k) for k in keys], dtype="S")) if bounds and len(keys) else np.zeros(len(keys))
            yield pd.Series(found.astype(np.int32))

    return find


def _sample(rows: DataFrame, per_draw: Column, seed: int) -> list:
    """Keys of rows (key, size) drawn on average once for each `per_draw` of size, in order, with their draws."""
    chance = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.withColumn("draws", F.floor(F.col("size") / per_draw + chance)).filter("draws > 0")
    return sorted((bytes(r.key), r.draws) for r in drawn.select("key", "draws").distinct().collect())


def _every(sample: list, draws: int) -> list[bytes]:
    """The keys at which each further `draws` draws are reached."""
    upto = np.cumsum([n for _, n in sample])
    return [sample[i][0] for i in range(len(sample)) if upto[i] // draws > (upto[i - 1] // draws if i else 0)]


def key_ranges(rows: DataFrame, ranges: int, seed: int) -> tuple[list[bytes], dict[int, tuple[int, int]]]:
    """Boundaries of about equally large ranges of rows (key, size), and each range's size and rows.

    What reaches the driver is the sample, `ranges` times SAMPLES keys on average, and one row per range.
    """
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    most = max(1.0, total / ranges)
    bounds = _every(_sample(rows, F.lit(most / SAMPLES), seed), SAMPLES)
    for turn in range(1, TURNS + 1):
        placed = rows.withColumn("range", _range_of(bounds)("key"))
        sizes = {r.range: (r.size, r.rows) for r in placed.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()}
        overfull = [k for k, (size, n) in sizes.items() if size > OVERFULL * most and n > 1]
        if not overfull or turn == TURNS:
            break
        denser = _sample(placed.filter(F.col("range").isin(overfull)), F.lit(most / SAMPLES / 4**turn), seed + turn)
        within: dict[int, list] = {}
        for key, draws in denser:
            within.setdefault(bisect_left(bounds, key), []).append((key, draws))
        more = {key for own in within.values() for key in _every(own, SAMPLES * 4**turn)}
        if more <= set(bounds):
            break
        bounds = sorted(more | set(bounds))
    return bounds, sizes


def shard_documents(docs: DataFrame, shards: int, ranges: int = RANGES, seed: int = 5) -> DataFrame:
    """Put each row into one of `shards` shards of about equal bytes, in the order of doc_id.

    Returns one row for each row of `docs`: doc_id, size (UTF-8 bytes of the text and
    ROW_BYTES more), text_crc32, shard, slot (the row's place in its shard, from 0) and
    `document`, the row with all its columns. A null text has no bytes; rows without a
    doc_id come first; rows that repeat a doc_id are spread by their texts, and only rows
    that also repeat the text stay together.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    size = (F.octet_length(text) + ROW_BYTES).cast("long")
    rows = docs.select("doc_id", sort_key(F.col("doc_id"), kind, F.col("text")).alias("key"), size.alias("size"), F.crc32(text).alias("text_crc32"), F.struct("*").alias("document"))
    bounds, sizes = key_ranges(rows.select("key", "size"), shards * ranges, seed)

    total, before, filled, places = sum(s for s, _ in sizes.values()), 0, [0] * shards, []
    for number, (size_of, count) in sorted(sizes.items()):
        shard = min(shards - 1, (2 * before + size_of) * shards // (2 * total))
        places.append((number, shard, filled[shard]))
        before, filled[shard] = before + size_of, filled[shard] + count
    places = docs.sparkSession.createDataFrame(places, "range int, shard int, begins long")

    in_range = Window.partitionBy("range").orderBy("key")
    rows = rows.withColumn("range", _range_of(bounds)("key")).withColumn("place", F.row_number().over(in_range) - 1)
    slot = (F.col("begins") + F.col("place")).alias("slot")
    return rows.join(F.broadcast(places), "range").select("doc_id", "size", "text_crc32", "shard", slot, "document")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of about equal bytes."""
    placed = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), 24)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
