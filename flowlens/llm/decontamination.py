"""Find benchmark passages in a corpus by winnowing.

Of the hashes of all runs of k words, the smallest in every stretch of w runs is
kept as a fingerprint. Two texts that share k + w - 1 words in a row keep the
same fingerprint there, so matching fingerprints find every shared passage of
that length, though only part of the runs are looked up. Each match is then
extended word by word to the whole shared passage.

The benchmark is the stated query set: its fingerprints go to all tasks in
blocks of bounded size, while the documents are read once per block, stay in
place and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.words import ALPHANUMERIC, Words, cut, grams, pieces

#: Words that a benchmark passage must share in a row; shorter items must occur whole.
SPAN = 13
#: Bytes of benchmark text in one block.
BLOCK_BYTES = 16 << 20

SPANS = "array<struct<begin:bigint,end:bigint,item:string>>"
_span = pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("item", pa.string())])


def winnow(words: Words, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of rows of words, and the word at which each begins.

    Any `span` words in a row hold at least one, which depends on these words alone.
    """
    k = span // 2 + 1
    w = span - k + 1
    hashes, at = grams(words, k)
    if len(hashes) < w:
        return hashes[:0], at[:0]
    least = hashes[: len(hashes) - w + 1].copy()
    for i in range(1, w):
        np.minimum(least, hashes[i : i + len(least)], out=least)
    least[at[w - 1 :] - at[: len(least)] != w - 1] = 0
    highest = np.zeros(len(hashes), np.uint64)
    for i in range(w):
        np.maximum(highest[i : i + len(least)], least, out=highest[i : i + len(least)])
    kept = np.flatnonzero((highest == hashes) & (hashes > 0))
    return hashes[kept], at[kept]


@dataclass
class Items:
    """A block of benchmark items; for each length of passage, its fingerprints in order with their words."""

    ids: np.ndarray
    words: np.ndarray
    first: np.ndarray
    prints: dict[int, tuple[np.ndarray, np.ndarray]]


def index_items(ids: list[str], texts: list[str | None], span: int) -> Items:
    words = cut(pa.array(texts, pa.large_string()), ALPHANUMERIC)
    length = np.minimum(np.diff(words.first), span)
    prints = {}
    for n in np.unique(length[length > 0]):
        hashes, at = winnow(words, int(n))
        own = length[np.searchsorted(words.first, at, "right") - 1] == n
        order = np.argsort(hashes[own], kind="stable")
        prints[int(n)] = hashes[own][order], at[own][order]
    return Items(np.array(ids, object), words.hash, words.first, prints)


def _agreeing(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """For each pair of places, how many words agree from there on in one direction, `room` at most."""
    count = np.zeros(len(i), np.int64)
    going = np.flatnonzero(room > 0)
    while len(going):
        n = count[going] * step
        going = going[a[i[going] + n] == b[j[going] + n]]
        count[going] += 1
        going = going[count[going] < room[going]]
    return count


def shared_passages(words: Words, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and item of the longest passages around each match that are as long as asked for."""
    found = []
    for span, (prints, places) in items.prints.items():
        hashes, at = winnow(words, span)
        low, high = np.searchsorted(prints, hashes, "left"), np.searchsorted(prints, hashes, "right")
        hit = np.flatnonzero(high > low)
        if not len(hit):
            continue
        times = high[hit] - low[hit]
        i = np.repeat(at[hit], times)
        nth = np.arange(len(i)) - np.repeat(np.cumsum(times) - times, times)
        j = places[np.repeat(low[hit], times) + nth]
        row, item = np.searchsorted(words.first, i, "right") - 1, np.searchsorted(items.first, j, "right") - 1
        after = np.minimum(words.first[row + 1] - i, items.first[item + 1] - j)
        before = np.minimum(i - words.first[row], j - items.first[item])
        end = i + _agreeing(words.hash, items.words, i, j, after, 1)
        begin = i - _agreeing(words.hash, items.words, i - 1, j - 1, before, -1)
        long = end - begin >= span
        found.append(np.unique(np.stack((begin[long], end[long], item[long])), axis=1))
    begin, end, item = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    return begin, end, item


def _search(items: Items):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the passages found in each document to its list."""
        for batch in batches:
            texts = pc.struct_field(batch["document"], "text")
            for row, piece in pieces(texts):
                part = batch.slice(row, len(piece))
                words = cut(piece, ALPHANUMERIC)
                begin, end, item = shared_passages(words, items)
                rows = np.searchsorted(words.first, begin, "right") - 1
                order = np.argsort(rows, kind="stable")
                own = words.first[rows[order]]
                spans = pa.StructArray.from_arrays(
                    [pa.array(begin[order] - own), pa.array(end[order] - own), pa.array(items.ids[item[order]], pa.string())],
                    fields=list(_span),
                )
                offsets = np.searchsorted(rows[order], np.arange(len(piece) + 1)).astype(np.int32)
                spans = pa.ListArray.from_arrays(pa.array(offsets), spans)
                count = pa.array(np.diff(words.first))
                names = ["document", "n_words", "earlier", "found"]
                yield pa.RecordBatch.from_arrays([part["document"], count, part["found"], spans], names)

    return search


def item_blocks(benchmark: DataFrame, most: int = BLOCK_BYTES) -> Iterator[tuple[list[str], list[str | None]]]:
    """The benchmark's item ids and texts in blocks of about `most` characters; a null id is an empty string."""
    ids, texts, size = [], [], 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    for item, text in rows.toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text or "")
        if size >= most:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts  # perhaps empty; the documents' words are counted all the same


def find_contamination(docs: DataFrame, benchmark: DataFrame, span: int = SPAN, one_in: int = 20) -> DataFrame:
    """How much of each document lies in passages of a benchmark.

    A word of a document is hit if it lies in `span` words in a row of an item,
    or in a whole shorter item. A document is contaminated if at least one
    in `one_in` of its words is hit. Returns one row for each row of `docs`: `document`, the
    row with all its columns, n_words, n_hit, item_ids (items found, in order as
    text) and contaminated. Null and empty texts have no words and are clean;
    items without words are never found; an empty benchmark finds nothing.
    """
    found = docs.select(F.struct("*").alias("document"), F.lit(None).cast(SPANS).alias("found"))
    schema = f"document {found.schema['document'].dataType.simpleString()}, n_words bigint, earlier {SPANS}, found {SPANS}"
    for ids, texts in item_blocks(benchmark):
        found = found.select("document", "found").mapInArrow(_search(index_items(ids, texts, span)), schema)
        found = found.withColumn("found", F.concat(F.coalesce("earlier", F.array().cast(SPANS)), "found"))
    merged = """aggregate(array_sort(found), struct(0L as n, 0L as upto), (s, x) -> struct(
        s.n + greatest(0L, x.end - greatest(x.begin, s.upto)) as n, greatest(s.upto, x.end) as upto)).n"""
    return found.select(
        "document",
        "n_words",
        F.expr(merged).alias("n_hit"),
        F.array_sort(F.array_distinct("found.item")).alias("item_ids"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """The documents that aren't contaminated, with their own columns."""
    return find_contamination(docs, benchmark, **options).filter("not contaminated").select("document.*")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document with the benchmark; items_sha256 is a digest of the items found."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    digest = F.sha2(F.array_join("item_ids", ",").cast("binary"), 256)
    return found.select(
        "document.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated"
    )
