"""Score texts by their probability over all segmentations into subword pieces.

A word's probability is the sum, over every way to cut it into pieces of a given
vocabulary, of the product of the pieces' probabilities; the forward recursion
sums them in log space. The vocabulary's order gives the first probabilities, and
the corpus re-estimates them: each turn counts how often each piece is expected to
occur in the distinct words of the training texts. A word seen in training is also
a piece as a whole, by its own frequency less a discount, which goes to the rest of
the lattice.

Pieces don't cross words, so each distinct word is computed once. The most
frequent words then go to all tasks in a table of fixed size; the others are
joined to the documents that hold them.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.scratch import most_frequent
from flowlens.llm.words import NOT_SPACE, Words, cut, pieces
from flowlens.session import materialize

#: Stands for the beginning of a word, as in the vocabulary file.
BEGIN = "▁"
SPACE = b" "
#: Words that go to all tasks: 24 bytes each.
COMMON_WORDS = 1 << 20
WORDS_AT_A_TIME = 50_000
_FILTER_BITS = 22
_ODD = 0x9E3779B97F4A7C15


def vocabulary_pieces(path: str | None = None) -> list[bytes]:
    """The pieces of a SentencePiece vocabulary by rank, as bytes in lower case, with a space for the word mark."""
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ranked = sorted((-model.get_score(i), i) for i in range(model.get_piece_size()))
    texts = [model.id_to_piece(i) for _, i in ranked if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [t.replace(BEGIN, " ").encode() for t in texts if not any("A" <= c <= "Z" for c in t)]


@dataclass
class Lattice:
    """Piece probabilities with an index by hash. Every single byte is a piece, so any word can be cut."""

    pieces: list[bytes]
    log_p: np.ndarray

    def __post_init__(self) -> None:
        powers = [pow(_ODD, i, 1 << 64) for i in range(max(map(len, self.pieces)))]
        hashes = [sum((b + 1) * powers[i] for i, b in enumerate(p)) % (1 << 64) for p in self.pieces]
        self.order = np.argsort(np.array(hashes, np.uint64))
        self.hashes = np.array(hashes, np.uint64)[self.order]
        self.lengths = sorted({len(p) for p in self.pieces})
        self.known = np.zeros(1 << _FILTER_BITS, bool)
        self.known[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    @classmethod
    def ranked(cls, vocabulary: list[bytes]) -> Lattice:
        """First probabilities: in inverse proportion to the rank; bytes that aren't listed come last."""
        listed = list(dict.fromkeys(vocabulary))
        listed += [bytes([b]) for b in range(256) if bytes([b]) not in set(listed)]
        weight = 1 / np.arange(10, len(listed) + 10)
        return cls(listed, np.log(weight / weight.sum()))

    def matches(self, text: np.ndarray, word_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, length and id of every piece within a word. word_end: for each byte, where its word ends."""
        up = np.full(len(text), _ODD, np.uint64)
        down = np.full(len(text), pow(_ODD, -1, 1 << 64), np.uint64)
        up[:1] = down[:1] = 1
        up, down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up)))
        found = []
        for length in self.lengths:
            at = np.flatnonzero(word_end - np.arange(len(text)) >= length)
            hashes = (sums[at + length] - sums[at]) * down[at]
            maybe = self.known[hashes >> np.uint64(64 - _FILTER_BITS)]
            at, hashes = at[maybe], hashes[maybe]
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            right = self.hashes[place] == hashes
            found.append((at[right], np.full(right.sum(), length), self.order[place[right]]))
        begin, length, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        return begin, length, piece

    def words(self, words: Words, weight: np.ndarray | None = None) -> np.ndarray:
        """Log probability of each word; with weights, instead the expected number of uses of each piece."""
        size = words.end - words.start + 1
        first = np.cumsum(size) - size
        text = np.full(size.sum(), SPACE[0], np.uint8)
        inner = np.ones(len(text), bool)
        inner[first] = False
        text[inner] = words.text[np.arange(len(text))[inner] - np.repeat(first - words.start + 1, size)[inner]]
        word = np.repeat(np.arange(len(size)), size)
        begin, length, piece = self.matches(text, np.repeat(first + size, size))
        log_p = self.log_p[piece]
        # A place before each byte and one at each word's end.
        begin_place = begin + word[begin]
        end_place = begin_place + length
        forward = np.full(len(text) + len(size), -np.inf)
        forward[first + np.arange(len(size))] = 0
        step = (begin - first[word[begin]] + length) * 256 + length
        order = np.argsort(step, kind="stable")
        turns = np.split(order, np.flatnonzero(np.diff(step[order])) + 1)
        for at in turns:
            forward[end_place[at]] = np.logaddexp(forward[end_place[at]], forward[begin_place[at]] + log_p[at])
        total = forward[first + size + np.arange(len(size))]
        if weight is None:
            return total
        backward = np.full(len(forward), -np.inf)
        backward[first + size + np.arange(len(size))] = 0
        step = (size[word[begin]] - (begin - first[word[begin]])) * 256 + length
        order = np.argsort(step, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(step[order])) + 1):
            backward[begin_place[at]] = np.logaddexp(backward[begin_place[at]], backward[end_place[at]] + log_p[at])
        used = np.exp(forward[begin_place] + log_p + backward[end_place] - total[word[begin]]) * weight[word[begin]]
        return np.bincount(piece, used, minlength=len(self.log_p))


def is_held_out(doc_id: Column, folds: int = 7, fold: int = 2) -> Column:
    """Whether a document is in the fold kept for evaluation, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def _texts(words: Words, at: np.ndarray) -> pa.Array:
    """The words at the given places as an Arrow column."""
    bounds = np.append(np.stack((words.start, words.end), axis=1).ravel(), len(words.text))
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(words.text)]
    words_and_gaps = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    return words_and_gaps.take(pa.array(2 * at)).cast(pa.binary())


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in training rows: (word, count). Words of held-out rows alone have 0.

    `docs` has text and held_out.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counted, texts = [], [], []
            training = ~batch["held_out"].to_numpy(zero_copy_only=False)
            for row, piece in pieces(batch["text"]):
                words = cut(piece, NOT_SPACE)
                if len(words.hash):
                    weight = np.repeat(training[row : row + len(piece)], np.diff(words.first))
                    own, at, which = np.unique(words.hash, return_index=True, return_inverse=True)
                    hashes.append(own)
                    counted.append(np.bincount(which, weight, minlength=len(own)))
                    texts.append(_texts(words, at))
            if hashes:
                own, at, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
                counts = np.bincount(which, np.concatenate(counted), minlength=len(own)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(texts).take(pa.array(at)), pa.array(counts)], ["word", "count"])

    return docs.select("text", "held_out").mapInArrow(count, "word binary, count bigint").groupBy("word").agg(F.sum("count").alias("count"))


def _in_lattice(lattice: Lattice, column: pa.Array, weight: np.ndarray | None = None) -> np.ndarray:
    parts = []
    for i in range(0, len(column), WORDS_AT_A_TIME):
        words = cut(column.slice(i, WORDS_AT_A_TIME).cast(pa.large_binary()).view(pa.large_string()), np.ones(256, bool))
        parts.append(lattice.words(words, None if weight is None else weight[i : i + WORDS_AT_A_TIME]))
    return np.concatenate(parts) if weight is None else np.sum(parts, axis=0)


def fit(counts: DataFrame, vocabulary: list[bytes], turns: int = 3) -> Lattice:
    """Estimate the pieces' probabilities from the distinct words of training by expectation maximisation."""
    lattice = Lattice.ranked(vocabulary)
    for _ in range(turns):
        now = counts.sparkSession.sparkContext.broadcast((lattice.pieces, lattice.log_p))

        def expect(batches: Iterable[pa.RecordBatch], now=now) -> Iterator[pa.RecordBatch]:
            total, own = 0, Lattice(*now.value)
            for batch in batches:
                if len(batch):
                    total = total + _in_lattice(own, batch["word"], np.ones(len(batch)))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.atleast_1d(total)[used], pa.float64())], ["piece", "uses"])

        uses = np.full(len(lattice.log_p), 0.1)
        found = counts.filter("count > 0").mapInArrow(expect, "piece bigint, uses double").groupBy("piece").agg(F.sum("uses").alias("uses"))
        found = found.toArrow()
        uses[found["piece"].to_numpy()] += found["uses"].to_numpy()
        lattice = Lattice(lattice.pieces, np.log(uses / uses.sum()))
    return lattice


def _word_scores(counts: DataFrame, lattice: Lattice, tokens: int) -> DataFrame:
    """For each word its hash, count and log10 probability, given the number of training tokens.

    What is taken from each seen word's count in favour of unseen words follows from
    the numbers of words seen once and twice.
    """
    seen = [F.coalesce(F.sum((F.col("count") >= 1).cast("long")), F.lit(0)), *(F.count_if(F.col("count") == n) for n in (1, 2))]
    distinct, once, twice = counts.agg(*seen).first()
    discount = once / (once + 2 * twice) if once and twice else 0.75
    left = (discount * distinct + 1) / (tokens + 2)
    shared = counts.sparkSession.sparkContext.broadcast((lattice.pieces, lattice.log_p))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Lattice(*shared.value)
        for batch in batches:
            if len(batch):
                hashes = cut(batch["word"].cast(pa.large_binary()).view(pa.large_string()), np.ones(256, bool)).hash
                whole = np.maximum(batch["count"].to_numpy() - discount, 0) / (tokens + 2)
                with np.errstate(divide="ignore"):
                    log_p = np.logaddexp(np.log(whole), np.log(left) + _in_lattice(own, batch["word"])) / np.log(10)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch["count"], pa.array(log_p)], ["word", "count", "log_p"])

    return counts.mapInArrow(score, "word bigint, count bigint, log_p double")


def score_texts(docs: DataFrame, held_out: Column, vocabulary: list[bytes], common_words: int = COMMON_WORDS) -> DataFrame:
    """Log10 probability of each text under the piece lattice and under smoothed word frequencies.

    Both learn from the rows that aren't held out. Words are split at ASCII white
    space, with A-Z lower-cased; each text ends with one more token. Returns one row
    for each row of `docs`: doc_id, held_out, n_tokens, n_known (tokens that occur in
    training), train_tokens, base_score and score. Null and blank texts consist of
    their end alone.
    """
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    counts = materialize(word_counts(docs))
    ends = docs.filter("not held_out").count()
    tokens, distinct = counts.filter("count > 0").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    tokens += ends
    scores = materialize(_word_scores(counts, fit(counts, vocabulary), tokens))

    top = most_frequent(scores, "count", common_words).toArrow()
    order = np.argsort(top["word"].to_numpy())
    common = docs.sparkSession.sparkContext.broadcast(tuple(top[c].to_numpy()[order] for c in ("word", "count", "log_p")))
    names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "score", "word", "times"]

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the sums over common words for each document, and one for each other word in it."""
        known, count, log_p = common.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for begin, piece in pieces(batch["text"]):
                words, n = cut(piece, NOT_SPACE), len(piece)
                hashes, rows = words.hash.view(np.int64), np.repeat(np.arange(n), np.diff(words.first))
                at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
                found = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                at, other = at[found], ~found
                sums = [np.bincount(rows[found], w, minlength=n).astype(float) for w in (count[at] > 0, np.log10(count[at] + 1.0), log_p[at])]
                part = batch.slice(begin, n)
                own = row + np.arange(n)
                size = pa.array(np.diff(words.first) + 1)
                columns = [pa.array(own), part["doc_id"], part["held_out"], size, pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(own), pa.array(np.zeros(n, np.int64))], names)
                m = int(other.sum())
                if m:
                    empty = [pa.nulls(m, c.type) for c in columns[1:]]
                    yield pa.RecordBatch.from_arrays([pa.array(own[rows[other]]), *empty, pa.array(hashes[other]), pa.array(np.ones(m, np.int64))], names)
                row += n

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row bigint, doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, base double, score double, word bigint, times bigint"
    rest = scores.select("word", "count", "log_p")
    looked_up = docs.mapInArrow(look_up, schema).join(rest, "word", "left")
    more = {"n_known": (F.col("count") > 0).cast("long"), "base": F.log10(F.col("count") + 1.0), "score": F.col("log_p")}
    sums = [F.sum(F.coalesce(F.col(c), F.lit(0)) + F.when(F.col("times") > 0, x).otherwise(0)).alias(c) for c, x in more.items()]
    per_row = looked_up.groupBy("row").agg(*[F.max(c).alias(c) for c in ("doc_id", "held_out", "n_tokens")], *sums)
    base = F.col("base") + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(tokens + distinct + (ends > 0) + 1))
    return per_row.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("score") + float(np.log10((ends + 1) / (tokens + 2)))).alias("score"),
    )


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document's text; a seventh of the documents are held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(docs, is_held_out(F.col("doc_id")), vocabulary_pieces())
