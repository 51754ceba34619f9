"""Score texts for toxicity after undoing disguised spellings.

Letters written as digits or signs, spaced out or repeated are taken as a noisy
channel: a Viterbi search over the letters that each sign may stand for finds the
most probable spelling under a character model of the corpus. The restored text is
then scored by words and word beginnings that mark toxic documents among the
labelled ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.words import ALPHANUMERIC, Words, beginnings, cut, grams, pieces
from flowlens.session import materialize

#: Letters that a sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "€": "e"}
SPACING = " .-_*"
#: Four letters, digits or signs or more, each by itself.
SPACED_OUT = re.compile(r"(?<![^\W_])(?:[^\W_]|[@$!|€])(?:[ .\-_*]{1,2}(?:[^\W_]|[@$!|€])(?![^\W_])){3,}")
TOKEN = re.compile(r"[\w@$!|€]+")
#: A letter three times, or signs before, within or after letters.
DISGUISED = re.compile(r"([^\W\d_])\1\1|(?:^|[^\W\d_])[0134578@$!|€9]+[^\W\d_]|[^\W\d_][0134578@$!|€9]+(?![^\W_])")
_unspaced = str.maketrans("", "", SPACING)
#: By character, all beyond ASCII as one: whether it may be a letter, a sign, spacing.
_codes = np.arange(129)
_LETTER = ((_codes >= 0x61) & (_codes <= 0x7A)) | (_codes == 128)
_SIGN = np.isin(_codes, [ord(c) for c in STANDS_FOR])
_SINGLE = _LETTER | _SIGN | ((_codes >= 0x30) & (_codes <= 0x39))
_SPACING = np.isin(_codes, [ord(c) for c in SPACING])
#: Log probabilities of the channel: a letter as a sign, a repeated letter, a sign meant as itself.
AS_SIGN, REPEATED, ITSELF = math.log(0.05), math.log(0.2), math.log(0.001)
UNSEEN = math.log(1e-6)
#: Bytes of the word beginnings that may mark a text, besides whole words.
BEGINNINGS = (4, 5, 6)
_FILTER_BITS = 22


class Restorer:
    """Finds the likeliest spelling of disguised words; `log_p` has log P(c | ab) for each trigram abc."""

    def __init__(self, log_p: dict[str, float]) -> None:
        self.log_p = log_p
        self.word = lru_cache(maxsize=100_000)(self._word)

    def _word(self, seen: str, doubled: bool) -> str:
        """The likeliest spelling; `doubled` says that a letter seen just twice is meant twice."""
        paths = {"  ": (0.0, None)}  # by the last two letters: score and the chain of letters so far
        for at, c in enumerate(seen):
            after: dict[str, tuple] = {}
            choices = [(x, AS_SIGN) for x in STANDS_FOR.get(c, "")] + [(c, ITSELF if c in STANDS_FOR else 0.0)]
            stretched = at and (not doubled or c * 3 in seen[max(0, at - 2) : at + 3])
            for last, (score, chain) in paths.items():
                options = [(last[1] + x, score + cost + self.log_p.get(last + x, UNSEEN), (x, chain)) for x, cost in choices]
                if stretched and any(x == last[1] for x, _ in choices):
                    options.append((last, score + REPEATED, chain))
                for key, total, letters in options:
                    if key not in after or total > after[key][0]:
                        after[key] = total, letters
            paths = after
        chain = max(((s + self.log_p.get(k + " ", UNSEEN), letters) for k, (s, letters) in paths.items()), key=lambda x: x[0])[1]
        letters = []
        while chain:
            letters.append(chain[0])
            chain = chain[1]
        return "".join(reversed(letters))

    def readings(self, seen: str) -> str:
        """What a disguised word may mean: two equal letters as two or one, `!` and `|` at the end as letters or not."""
        seen = seen.translate(_unspaced)
        return " ".join(dict.fromkeys(self.word(form, doubled) for form in (seen, seen.rstrip("!|")) for doubled in (True, False)))

    def text(self, text: str) -> str:
        """The text in lower case with the readings of disguised words; words not spaced out also stay as they are."""
        text = SPACED_OUT.sub(lambda m: f" {self.readings(m[0])} ", text.lower())
        return TOKEN.sub(lambda m: f"{m[0]} {self.readings(m[0])}" if DISGUISED.search(m[0]) else m[0], text)


def character_model(docs: DataFrame, trigrams: int = 200_000) -> dict[str, float]:
    """Log P(c | ab) for the most frequent trigrams of the words in all of `docs`."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, piece in pieces(batch["text"].fill_null("")):
                plain = "  " + re.sub(r"[\W\d_]+", "  ", "\n".join(piece.to_pylist()).lower()) + " "
                chars = np.frombuffer(plain.encode("utf-32-le"), np.uint32).astype(np.int64)
                found.append(pc.value_counts(pa.array(chars[:-2] << 42 | chars[1:-1] << 21 | chars[2:])))
            if found:
                every = pa.table({"trigram": pa.concat_arrays([x.field(0) for x in found]), "times": pa.concat_arrays([x.field(1) for x in found])})
                sums = every.group_by("trigram", use_threads=False).aggregate([("times", "sum")])
                yield from sums.select(["trigram", "times_sum"]).rename_columns(["trigram", "times"]).to_batches()

    counts = docs.select("text").mapInArrow(count, "trigram bigint, times bigint").groupBy("trigram").agg(F.sum("times").alias("times"))
    most = counts.orderBy(F.desc("times"), "trigram").limit(trigrams).toLocalIterator()
    times = {"".join(chr(r.trigram >> bits & 0x1FFFFF) for bits in (42, 21, 0)): r.times for r in most}
    before: Counter = Counter()
    for trigram, n in times.items():
        before[trigram[:2]] += n
    return {t: math.log(n / (before[t[:2]] + 1)) for t, n in times.items()}


def _marks(words: Words) -> Iterator[np.ndarray]:
    yield words.hash
    for n in BEGINNINGS:
        yield beginnings(words, n)


def maybe_disguised(texts: list[str]) -> np.ndarray:
    """Rows of lower-case texts that may hold disguised words, among them all that SPACED_OUT or DISGUISED match.

    They have a letter three times, a sign beside a letter, or two single characters
    in a row with spacing around them. All characters beyond ASCII count as letters.
    """
    chars = np.frombuffer("\n".join([*texts, "\n\n\n"]).encode("utf-32-le"), np.uint32)
    kind = np.minimum(chars, 128)
    letter, sign, spacing = _LETTER[kind], _SIGN[kind] | (chars == ord("€")), _SPACING[kind]
    thrice = letter[2:] & (chars[2:] == chars[1:-1]) & (chars[1:-1] == chars[:-2])
    beside = (sign[:-1] & letter[1:]) | (letter[:-1] & sign[1:])
    alone = spacing[:-2] & _SINGLE[kind][1:-1] & spacing[2:]
    two = alone[:-3] & (alone[2:-1] | alone[3:])
    places = np.concatenate([np.flatnonzero(x) for x in (thrice, beside, two)])
    ends = np.cumsum([len(text) + 1 for text in texts])
    return np.unique(np.searchsorted(ends, places, "right"))


def _restored(texts: pa.Array, restorer: Restorer) -> Words:
    """The words of the texts in lower case, with disguised ones restored."""
    new = [text.lower() for text in texts.to_pylist()]
    for row in maybe_disguised(new):
        new[row] = restorer.text(new[row])
    return cut(pa.array(new, pa.large_string()), ALPHANUMERIC)


@dataclass
class Markers:
    """What marks toxic texts: hashes in order, each with log(1 - its share of toxic texts); rest: that of texts without any."""

    trigrams: dict[str, float]
    hashes: np.ndarray
    log_clean: np.ndarray
    rest: float


def _without_copies(sample: DataFrame) -> DataFrame:
    """One text of those whose smallest three-word hash is the same, as it mostly is for near copies."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, piece in pieces(batch["text"].fill_null("")):
                words = cut(piece, ALPHANUMERIC)
                hashes, at = grams(words, 3)
                bounds = np.searchsorted(at, words.first)
                least = [hashes[a:b].min() if b > a else words.hash[i:j].sum() for a, b, i, j in zip(bounds, bounds[1:], words.first, words.first[1:])]
                part = batch.slice(row, len(piece))
                yield pa.RecordBatch.from_arrays([part["text"], part["toxic"], pa.array(np.array(least, np.uint64).view(np.int64))], ["text", "toxic", "least"])

    kind = sample.schema["toxic"].dataType.simpleString()
    return sample.select("text", "toxic").mapInArrow(sign, f"text string, toxic {kind}, least bigint").dropDuplicates(["least", "toxic"])


def learn(labelled: DataFrame, most_rows: int = 20_000, least_part: float = 0.01, least_share: float = 0.95, docs: DataFrame | None = None) -> Markers:
    """Learn from labelled texts (doc_id, text, toxic), a fixed choice of about `most_rows` of them if there are more.

    The character model covers all of `docs`, or else all labelled texts.

    A word or beginning is a marker if it occurs in `least_part` of the toxic texts,
    and in five at least (near copies count once), and `least_share` of the texts that hold it are toxic.
    Without toxic rows there are no markers.
    """
    labelled = labelled.filter("toxic is not null")
    share = most_rows / max(most_rows, labelled.count())
    sample = labelled.filter(F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) < share * 1_000_000)
    sample = materialize(_without_copies(sample))
    trigrams = character_model(labelled if docs is None else docs)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(trigrams)
        for batch in batches:
            for row, piece in pieces(batch["text"].fill_null("")):
                words = _restored(piece, restorer)
                toxic = batch["toxic"].slice(row, len(piece)).to_numpy().astype(bool)
                marks = list(_marks(words))
                own = [np.unique(np.concatenate([m[words.first[i] : words.first[i + 1]] for m in marks])) for i in range(len(piece))]
                mark, at = np.unique(np.concatenate(own), return_inverse=True)
                bad = np.bincount(at, np.repeat(toxic, [len(x) for x in own]), minlength=len(mark)).astype(np.int64)
                every = np.bincount(at, minlength=len(mark))
                yield pa.RecordBatch.from_arrays([pa.array(mark.view(np.int64)), pa.array(bad), pa.array(every)], ["mark", "toxic", "texts"])

    counts = sample.select("text", "toxic").mapInArrow(count, "mark bigint, toxic bigint, texts bigint")
    counts = counts.groupBy("mark").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    least = max(5, least_part * sample.filter("toxic = 1").count())
    found = counts.filter((F.col("toxic") >= least) & (F.col("toxic") >= least_share * F.col("texts")) & (F.col("mark") != 0)).toArrow()
    hashes = found["mark"].to_numpy().view(np.uint64)
    share = (found["toxic"].to_numpy() + 0.5) / (found["texts"].to_numpy() + 1)
    order = np.argsort(hashes)
    return Markers(trigrams, hashes[order], np.log1p(-share[order]), math.log1p(-0.01))


def score_toxicity(docs: DataFrame, markers: Markers, threshold: float = 0.7) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from the threshold on) to each row of `docs`, which comes as `document`.

    The score is the probability that at least one of the text's distinct markers is
    right. Null and empty texts have none and score low.
    """
    shared = docs.sparkSession.sparkContext.broadcast(markers)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        restorer = Restorer(own.trigrams)
        known = np.zeros(1 << _FILTER_BITS, bool)
        known[own.hashes >> np.uint64(64 - _FILTER_BITS)] = True
        for batch in batches:
            for row, piece in pieces(pc.struct_field(batch["document"], "text").fill_null("")):
                words, n = _restored(piece, restorer), len(piece)
                found = []
                for mark in _marks(words):
                    at = np.flatnonzero(known[mark >> np.uint64(64 - _FILTER_BITS)])
                    place = np.minimum(np.searchsorted(own.hashes, mark[at]), max(0, len(own.hashes) - 1))
                    right = own.hashes[place] == mark[at] if len(at) else at.astype(bool)
                    rows = np.searchsorted(words.first, at[right], "right") - 1
                    found.append(np.stack((rows, place[right])))
                rows, place = np.unique(np.concatenate(found, axis=1), axis=1)
                scores = -np.expm1(np.bincount(rows, own.log_clean[place], minlength=n) + own.rest)
                yield pa.RecordBatch.from_arrays([batch["document"].slice(row, n), pa.array(np.clip(scores, 0, 1))], ["document", "score"])

    rows = docs.select(F.struct("*").alias("document"))
    scored = rows.mapInArrow(score, f"document {rows.schema['document'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def is_held_out(doc_id: Column, folds: int = 3, fold: int = 1) -> Column:
    """Whether a document's label is kept for evaluation, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> Markers:
    """Markers from the labelled documents that aren't held out."""
    labels = labels.filter(~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return learn(docs.select("doc_id", "text").join(labels, "doc_id"), docs=docs)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    markers = learn_from_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = score_toxicity(docs, markers)
    return scored.select("document.doc_id", is_held_out(F.col("document.doc_id")).alias("held_out"), "score", "predicted")
