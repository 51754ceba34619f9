"""Join texts by the Jaccard similarity of their word n-grams, with prefixes of adaptive length.

With the n-grams of all documents in one order, rare ones first, two sets that
overlap by o grams share at least m of them among the first |set| - o + m of each
set. For m = 1 that is the plain prefix filter. A document whose prefix holds
frequent grams would meet many candidates; it gets a longer prefix and has to
share as many more grams before a pair is compared. m is chosen by estimated cost.

Equal sets are one class from the start, and one text stands for each. Within a group
of near copies, most documents are linked through a few leaders; then only pairs that no
chain of links joins yet are compared, so a large group doesn't cost all of its pairs.
Grams of one passage mostly occur in the same documents. They are joined as one, so a pair
is met once for each shared passage and not once for each of its words.
Grams that are left to one group take no part in later turns, and only texts of
compared pairs are moved.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.graph import components
from flowlens.llm.scratch import Scratch, most_frequent
from flowlens.llm.words import NOT_SPACE, ODD, cut, grams, mix, pieces
from flowlens.operators.joins import broadcast_if_small
from flowlens.session import materialize

#: Frequent grams whose counts shape the order. Others count as rare; results are the same with any number.
FREQUENT = 200_000
#: Occurrences within one flush of a task, and in all, that make a gram frequent.
SEEN_IN_FLUSH, SEEN_IN_ALL = 3, 6
FLUSH = 4_000_000
MOST_MATCHES = 8
#: Cost of comparing a pair, in looked-up prefix grams.
COMPARE_COST = 20
LEADER_TURNS = 4
#: Share of compared pairs that must be links for another turn of leaders to pay.
LEAST_LINKED = 0.1
#: Open pairs for each row of shared grams up to which leaders are of no use.
FEW_PAIRS = 1
#: Rows of two numbers that are sent to all tasks; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Bits of a gram's hash that are sent beyond those that number all grams. Of grams so cut, one in 2**8
#: meets another one by chance; that adds pairs to compare and loses none.
SPARE_BITS = 8
#: 64-bit words of the sketch that rules out dissimilar pairs before their texts are moved.
SKETCH_WORDS = 16
SKETCH = [f"sketch_{i}" for i in range(SKETCH_WORDS)]


def gram_sets(texts: pa.Array, n: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The sorted distinct n-gram hashes of each text, in pieces with their first row.

    A text of fewer than n words has one gram, the whole text; one without words has none.
    """
    for row, piece in pieces(texts):
        words = cut(piece, NOT_SPACE)
        hashes, at = grams(words, n)
        bounds = np.searchsorted(at, words.first)
        sets = []
        for i in range(len(piece)):
            own = hashes[bounds[i] : bounds[i + 1]].copy()
            if not len(own) and words.first[i + 1] > words.first[i]:
                short = np.uint64(0)
                with np.errstate(over="ignore"):
                    for h in words.hash[words.first[i] : words.first[i + 1]]:
                        short = mix(short * ODD + h)
                own = np.array([short], np.uint64)
            own.sort()
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own)
        yield row, sets


def set_id(grams_of: np.ndarray) -> int | None:
    """A 64-bit digest of a sorted set; null for the empty one."""
    if not len(grams_of):
        return None
    order = mix(np.arange(len(grams_of), dtype=np.uint64))
    return int(mix(np.bitwise_xor.reduce(mix(grams_of + order))[None]).view(np.int64)[0])


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """A bitmap of each set, as rows of 64-bit words: each gram turns one bit over."""
    bits = np.zeros(len(sets) * SKETCH_WORDS, np.uint64)
    all_grams = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    word = (all_grams >> np.uint64(6)) % np.uint64(SKETCH_WORDS)
    np.bitwise_xor.at(bits, row * SKETCH_WORDS + word.astype(np.int64), np.uint64(1) << (all_grams & np.uint64(63)))
    return bits.view(np.int64).reshape(-1, SKETCH_WORDS)


def _unlike() -> Column:
    """How many bits differ between the sketches of x and y. Each stands for a gram that one of the sets lacks."""
    return sum((F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in SKETCH), F.lit(0))


def _not_ruled_out(percent: int) -> Column:
    """Whether the sketches of x and y allow them to be similar: similar sets lack few of each other's grams."""
    return _unlike() * (100 + percent) <= (F.col("x.size") + F.col("y.size")) * (100 - percent)


def frequent_grams(texts: DataFrame, n: int, scratch: Scratch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the most frequent grams, by hash."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            together = np.concatenate(held) if held else np.zeros(0, np.uint64)
            together.sort()
            begins = np.flatnonzero(np.concatenate((together[:1] == together[:1], together[1:] != together[:-1])))
            times = np.diff(np.append(begins, len(together)))
            often = times >= SEEN_IN_FLUSH
            return pa.RecordBatch.from_arrays([together[begins[often]].view(np.int64), times[often]], ["gram", "times"])

        for batch in batches:
            for _, sets in gram_sets(batch["text"], n):
                held += sets
                size += sum(map(len, sets))
                if size >= FLUSH:
                    yield flush()
                    held, size = [], 0
        yield flush()

    counts = texts.select("text").mapInArrow(count, "gram bigint, times bigint").groupBy("gram").agg(F.sum("times").alias("times"))
    counts = scratch.write(counts.filter(F.col("times") >= SEEN_IN_ALL))
    top = most_frequent(counts, "times", FREQUENT).toArrow()
    scratch.remove(counts)
    hashes, times = top["gram"].to_numpy().view(np.uint64), top["times"].to_numpy()
    order = np.argsort(hashes)
    return hashes[order], times[order]


def _in_order(own: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A set with its rare grams first, then by count, and the counts."""
    hashes, times = frequent
    count = np.ones(len(own), np.int64)
    if len(hashes):
        at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
        known = hashes[at] == own
        count[known] = times[at[known]]
        order = np.argsort(count, kind="stable")
        return own[order], count[order]
    return own, count


def needed_matches(count: np.ndarray, overlap: int) -> int:
    """The number m of shared prefix grams to ask for, by the cost of a prefix that long.

    At most the sum of its grams' other occurrences, divided by m, are documents that share m of them.
    """
    m = np.arange(1, min(MOST_MATCHES, overlap) + 1)
    length = len(count) - overlap + m
    looked_up = np.cumsum(count)[length - 1]
    return int(m[np.argmin(looked_up + COMPARE_COST * (looked_up - length) / m)])


def prefixes(texts: DataFrame, n: int, percent: int, bits: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Prefix grams (gram, set_id, size, place, matches, common) of each text. Of a gram's hash, `bits` are kept."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["set_id"].to_numpy()
            for row, sets in gram_sets(batch["text"], n):
                parts = []
                for set_id, own in zip(ids[row:], sets):
                    ordered, count = _in_order(own, shared.value)
                    overlap = -(-percent * len(own) // 100)
                    matches = needed_matches(count, overlap)
                    length = len(own) - overlap + matches
                    # One number travels instead of four: size, place, matches and whether the gram is frequent.
                    about = (len(own) << 32) + (np.arange(length) << 4) + 2 * (matches - 1) + (count[:length] > 1)
                    parts.append((ordered[:length] >> np.uint64(64 - bits), np.full(length, set_id), about))
                yield pa.RecordBatch.from_arrays([np.concatenate(c).view(np.int64) for c in zip(*parts)], ["gram", "set_id", "about"])

    return texts.select("set_id", "text").mapInArrow(select, "gram bigint, set_id bigint, about bigint")


def shared_grams(found: DataFrame) -> DataFrame:
    """The prefix grams that several sets may share: (gram, set_id, size, place, matches)."""
    common = F.col("about").bitwiseAND(1) == 1
    # Frequent grams are shared anyway; they are spread over tasks instead of meeting in one.
    found = found.withColumn("spread", F.when(common, F.pmod("set_id", F.lit(4096))).otherwise(0))
    same = Window.partitionBy("gram", "spread")
    found = found.withColumn("shared", F.min("set_id").over(same) != F.max("set_id").over(same)).filter(common | F.col("shared"))
    place = F.shiftright("about", 4).bitwiseAND((1 << 28) - 1)
    matches = F.shiftright("about", 1).bitwiseAND(7) + 1
    return found.select("gram", "set_id", F.shiftright("about", 32).cast("int").alias("size"), place.cast("int").alias("place"), matches.cast("int").alias("matches"))


def shared_passages(shared: DataFrame) -> DataFrame:
    """The same rows with all grams that occur in the same sets as one; `weight` says how many they are.

    `place` is that of the first gram, so that no pair that any of them finds is lost.
    """
    sharers = F.xxhash64(F.bit_xor(F.xxhash64("set_id")), F.min("set_id"), F.max("set_id")).alias("passage")
    by_gram = shared.groupBy("gram").agg(sharers, (F.min("set_id") != F.max("set_id")).alias("several"))
    rows = shared.join(by_gram.filter("several").drop("several"), "gram").groupBy(F.col("passage").alias("gram"), "set_id")
    return rows.agg(F.min("size").alias("size"), F.min("place").alias("place"), F.min("matches").alias("matches"), F.count("*").alias("weight"))


def _similar(pairs: DataFrame, texts: DataFrame, n: int, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough. Only texts in pairs are moved, to their partner b."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            _, first, which = np.unique(batch["b"].to_numpy(), return_index=True, return_inverse=True)
            partners = [own for _, sets in gram_sets(batch["text_b"].take(pa.array(first)), n) for own in sets]
            near = []
            for row, sets in gram_sets(batch["text_a"], n):
                for own, partner in zip(sets, which[row:]):
                    other = partners[partner]
                    both = len(np.intersect1d(own, other, assume_unique=True))
                    near.append(both * 100 >= (len(own) + len(other) - both) * percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    first = texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")).join(broadcast_if_small(pairs, BROADCAST_ROWS), "a")
    second = texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b"))
    second = second.join(broadcast_if_small(pairs.select("b").distinct(), BROADCAST_ROWS), "b", "left_semi")
    return scratch.write(first.join(second, "b").mapInArrow(compare, "a bigint, b bigint"))


def _may_be_similar(percent: int) -> Column:
    """Whether two rows of one gram, x and y, lie within the prefixes that a similar pair of their sizes shares."""
    overlap = F.ceil(F.lit(percent) * (F.col("x.size") + F.col("y.size")) / F.lit(100.0 + percent) - 1e-9)
    matches = F.least("x.matches", "y.matches")
    near = F.least("x.size", "y.size") * 100 >= F.greatest("x.size", "y.size") * percent
    return near & (F.col("x.place") < F.col("x.size") - overlap + matches) & (F.col("y.place") < F.col("y.size") - overlap + matches)


def _open_grams(members: DataFrame, first: bool) -> DataFrame:
    """Grams that several groups share, with a leader, another one in each turn, and pairs between groups for each row."""
    leader = F.min(F.struct("rank", "set_id", "size", "place", "matches", "component")).alias("leader")
    if first:  # each set is a group of its own
        by_gram = members.groupBy("gram").agg(F.count("*").alias("rows"), F.count("*").alias("within"), leader)
    else:
        in_groups = members.groupBy("gram", "component").agg(F.count("*").alias("rows"), leader)
        within = F.sum(F.col("rows") * F.col("rows")).alias("within")
        by_gram = in_groups.groupBy("gram").agg(within, F.sum("rows").alias("rows"), F.min("leader").alias("leader"))
    return by_gram.filter("rows * rows > within").select("gram", "leader", F.expr("(rows - within / rows) / 2").alias("pairs"))


def similar_sets(shared: DataFrame, sketches: DataFrame, texts: DataFrame, n: int, percent: int, scratch: Scratch) -> DataFrame:
    """Groups (node, component) of all sets that chains of similar pairs join."""
    members, groups, linked = shared.withColumn("component", F.col("set_id")), None, 1.0
    for turn in range(LEADER_TURNS + 1):
        # In each turn, the grams that a group shares get more different leaders.
        ranked = members.withColumn("rank", F.xxhash64("set_id", F.lit(turn), F.pmod("gram", F.lit(16**turn))))
        still_open = scratch.write(members.join(_open_grams(ranked, turn == 0), "gram"))
        scratch.remove(shared if turn == 0 else members)
        members = still_open.drop("leader", "pairs")
        rows, pairs = still_open.agg(F.count("*"), F.coalesce(F.sum("pairs"), F.lit(0.0))).first()
        if turn == LEADER_TURNS or pairs <= FEW_PAIRS * rows or linked < LEAST_LINKED:
            break
        # Compare each set with that of its grams' leaders which looks most like it.
        both = still_open.select(F.struct(*members.columns).alias("x"), F.col("leader").alias("y"))
        both = both.filter((F.col("x.component") != F.col("y.component")) & _may_be_similar(percent))
        pairs = both.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()
        for name, side in (("a", "x"), ("b", "y")):
            pairs = pairs.join(sketches.select(F.col("set_id").alias(name), F.struct("size", *SKETCH).alias(side)), name)
        pairs = pairs.filter(_not_ruled_out(percent)).select("a", "b", _unlike().alias("unlike")).groupBy("a")
        pairs = scratch.write(pairs.agg(F.min_by("b", F.struct("unlike", "b")).alias("b")))
        links = _similar(pairs, texts, n, percent, scratch)
        linked = links.count() / max(1, pairs.count())
        groups = _joined(groups, links, scratch)
        members = members.drop("component").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        members = scratch.write(members.withColumn("component", F.coalesce("component", "set_id")))
        scratch.remove(still_open, pairs)

    members = scratch.write(members.join(sketches.drop("size"), "set_id"))
    x, y = members.alias("x"), members.alias("y")
    different = (F.col("x.set_id") < F.col("y.set_id")) & (F.col("x.component") != F.col("y.component"))
    pairs = x.join(y, (F.col("x.gram") == F.col("y.gram")) & different & _may_be_similar(percent) & _not_ruled_out(percent))
    pairs = pairs.groupBy(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
    pairs = pairs.agg(F.sum(F.greatest("x.weight", "y.weight")).alias("found"), F.min(F.least("x.matches", "y.matches")).alias("needed")).filter("found >= needed")
    pairs = scratch.write(pairs.select("a", "b"))
    groups = _joined(groups, _similar(pairs, texts, n, percent, scratch), scratch)
    scratch.remove(still_open, members, pairs)
    return groups


def _joined(groups: DataFrame | None, links: DataFrame, scratch: Scratch) -> DataFrame:
    """The groups after more links."""
    joined = components(links if groups is None else links.union(groups.toDF("a", "b")))
    scratch.remove(links)
    return joined


def _one_text_each(docs: DataFrame, infos: DataFrame, scratch: Scratch) -> DataFrame:
    """One text (set_id, text) for each set with grams."""
    rows = infos.filter("set_id is not null").groupBy("set_id", "doc_id", "text_key").count()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "count")).alias("one")
    one = rows.groupBy("set_id").agg(first).select("set_id", "one.*").toDF("set_id", "no_id", "one_id", "one_key", "rows").drop("no_id")
    one = scratch.write(one)
    texts = docs.select("doc_id", "text").withColumn("text_key", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("one_id")) & (F.col("text_key") == F.col("one_key"))
    texts = texts.join(broadcast_if_small(one.drop("rows"), BROADCAST_ROWS), same).select("set_id", "text")
    return texts if one.filter("rows > 1").isEmpty() else scratch.write(texts.dropDuplicates(["set_id"]))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Group documents that chains of similar texts join.

    Words are split at ASCII white space, with A-Z lower-cased. Two texts are
    similar if their sets of distinct n-word grams share at least `percent` of all
    grams in either; a text of fewer words has itself as its only gram. Returns one
    row for each row of `docs`: doc_id, text_key (a hash of the text), n_shingles,
    component_id, the smallest doc_id in the group, and group_id, which names the group
    even if its rows have no ids. Null and blank texts have
    no grams and stay alone. Rows with equal ids are each judged by their own text.
    """

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in gram_sets(batch["text"], n):
                part = batch.slice(row, len(sets))
                columns = [part["doc_id"], part["text_key"], pa.array([set_id(x) for x in sets], pa.int64()), pa.array([len(x) for x in sets], pa.int64())]
                columns += list(np.ascontiguousarray(sketch(sets).T))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "set_id", "n_shingles", *SKETCH])

    kind = docs.schema["doc_id"].dataType.simpleString()
    infos = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    scratch = Scratch(docs.sparkSession, "near_duplicates")
    schema = f"doc_id {kind}, text_key bigint, set_id bigint, n_shingles bigint" + "".join(f", {c} bigint" for c in SKETCH)
    infos = scratch.write(infos.mapInArrow(describe, schema))
    texts = _one_text_each(docs, infos, scratch)
    bits = min(64, max(16, int(infos.agg(F.sum("n_shingles")).first()[0] or 0).bit_length() + SPARE_BITS))
    by_gram = scratch.write(shared_grams(prefixes(texts, n, percent, bits, frequent_grams(texts, n, scratch))))
    shared = scratch.write(shared_passages(by_gram))
    scratch.remove(by_gram)
    sketches = infos.filter("set_id is not null").select("set_id", F.col("n_shingles").cast("int").alias("size"), *SKETCH)
    sketches = scratch.write(sketches.dropDuplicates(["set_id"]))
    groups = similar_sets(shared, sketches, texts, n, percent, scratch)

    with_words = infos.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    with_words = with_words.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    with_words = with_words.withColumn("component", F.coalesce("component", "set_id"))
    firsts = with_words.groupBy("component").agg(F.min("first").alias("component_id"))
    by_set = with_words.join(firsts, "component").select("set_id", "component_id", F.col("component").alias("group_id"))
    alone = infos.filter("set_id is null").withColumns({"component_id": F.col("doc_id"), "group_id": F.lit(None).cast("long")})
    grouped = infos.filter("set_id is not null").join(by_set, "set_id").unionByName(alone)
    return grouped.select("doc_id", "text_key", "n_shingles", "component_id", "group_id")


def keep_one(docs: DataFrame, **options: int) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id, with its own columns.

    Null and blank texts all stay. Of repeated rows one stays.
    """
    groups = near_duplicates(docs, **options).filter("group_id is not null").groupBy("group_id", "doc_id", "text_key").count()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "count")).alias("kept")
    kept = groups.groupBy("group_id").agg(first).select("kept.*").toDF("no_id", "kept_id", "kept_key", "rows").drop("no_id")
    kept = materialize(kept)
    rows = docs.select(F.struct("*").alias("document"), "doc_id", F.xxhash64("text").alias("text_key"))
    found = rows.join(broadcast_if_small(kept, BROADCAST_ROWS), F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key")))
    blank = docs.filter(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    if not kept.filter("rows > 1").isEmpty():
        found = found.filter("rows = 1").union(found.filter("rows > 1").dropDuplicates(["kept_id", "kept_key"]))
    return found.select("document.*").union(blank)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "n_shingles", "component_id")
