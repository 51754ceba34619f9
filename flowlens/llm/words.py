"""Cut Arrow text columns into hashed words, a batch at a time.

The UTF-8 bytes of a batch are handled as one NumPy array, so that cutting and
hashing cost a few passes over the bytes and no Python work per word. A word is
a run of word bytes; the end of a row also ends its word. Null texts have no
words. Equal words have equal 64-bit hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; a longer single text is still handled whole.
CHUNK_BYTES = 1 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)

_codes = np.arange(256)
#: `[^\x20\x09-\x0D]`: everything but ASCII white space.
NOT_SPACE = ~((_codes == 0x20) | ((_codes >= 0x09) & (_codes <= 0x0D)))
#: `[^\x00-\x2F\x3A-\x60\x7B-\x7F]`: digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = (_codes >= 0x80) | ((_codes >= 0x30) & (_codes <= 0x39)) | ((_codes >= 0x61) & (_codes <= 0x7A))
_LOWER = np.where((_codes >= 0x41) & (_codes <= 0x5A), _codes + 32, _codes).astype(np.uint8)
#: Keeps the first 0 to 8 bytes of a little-endian 64-bit value.
_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)


@dataclass
class Words:
    """The words of some rows: word i is text[start[i]:end[i]]; row r has words first[r] to first[r + 1].

    The text ends with eight spare bytes or more.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def word(self, i: int) -> bytes:
        return self.text[self.start[i] : self.end[i]].tobytes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits; no two values become one."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _offsets(column: pa.LargeStringArray) -> np.ndarray:
    if not len(column):
        return np.zeros(1, np.int64)
    return np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]


def pieces(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of about `most` bytes of text each, with the row at which each begins."""
    column = column.cast(pa.large_string())
    offsets, row = _offsets(column), 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, column.slice(row, end - row)
        row = end


def cut(column: pa.Array, word_bytes: np.ndarray) -> Words:
    """Lower-case A-Z, then cut every text into runs of the given bytes."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = _offsets(column)
    size = int(offsets[-1] - offsets[0])
    text = np.zeros(size + 9, np.uint8)
    if size:
        raw = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        np.take(_LOWER, raw, out=text[:size], mode="clip")
    offsets = offsets - offsets[0]
    inside = np.zeros(size + 1, bool)
    np.take(word_bytes, text[:size], out=inside[:size], mode="clip")
    edges = np.flatnonzero(np.concatenate((inside[:1], inside[1:] != inside[:-1])))
    start, end = edges[0::2], edges[1::2]
    rows = np.unique(offsets[(offsets > 0) & (offsets < size)])
    joined = rows[inside[rows] & inside[rows - 1]]
    start = np.insert(start, np.searchsorted(start, joined), joined)
    end = np.insert(end, np.searchsorted(end, joined), joined)

    length = end - start
    eight = np.ndarray((size + 2,), "<u8", text, 0, (1,))
    hashed = mix((eight[start] & _KEEP[np.minimum(length, 8)]) + length.astype(np.uint64) * ODD)
    at, longer = 8, np.flatnonzero(length > 8)
    while len(longer):
        part = eight[start[longer] + at] & _KEEP[np.minimum(length[longer] - at, 8)]
        hashed[longer] = mix(hashed[longer] * ODD + part)
        at += 8
        longer = longer[length[longer] > at]
    return Words(text, start, end, hashed, np.searchsorted(start, offsets))


def grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words within a row, and the word at which each begins."""
    count = len(words.hash) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(count, n, np.uint64)
    for k in range(n):
        total = total * ODD + words.hash[k : k + count]
    row_end = np.repeat(words.first[1:], np.diff(words.first))[:count]
    at = np.flatnonzero(row_end - np.arange(count) >= n)
    return mix(total[at]), at


def beginnings(words: Words, n: int) -> np.ndarray:
    """Hashes of the first n bytes, up to 8, of each word; 0 for shorter words."""
    eight = np.ndarray((len(words.text) - 7,), "<u8", words.text, 0, (1,))
    return np.where(words.end - words.start >= n, mix((eight[words.start] & _KEEP[n]) ^ np.uint64(n)), np.uint64(0))
