"""Encoding of window and labelled rows into model columns.

The two top-protocol lists become ten rank slots (``protocol_1..5`` and
``i_protocol_1..5``); a one-hot column ``<slot>_<value>`` exists for each value
a slot takes. Long form (one row per row and column) keeps the schema static
however large the vocabulary grows: the vocabulary is joined on ``slot``,
broadcast when a count shows it small, otherwise through a salted shuffle join
so that no slot key lands on a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens import config
from flowlens.operators.joins import broadcast_if_small
from flowlens.schema import FEATURES, INTERNAL_PROTOCOL_SLOTS, LINE_KEY, PROTOCOL_SLOTS, SLOTS, TOP_LISTS

# A vocabulary up to this many (slot, value) entries is broadcast to the join.
VOCABULARY_BROADCAST_LIMIT = 200_000
# Salt buckets per slot when the vocabulary is too large to broadcast.
VOCABULARY_SALT = 64


def parse_protocol_list(text: Column) -> Column:
    """Items of a stored list text: every text between single quotes, in order.

    Reads ``['TCP' 'ARP']`` and ``['TCP', 'ARP']`` alike; null gives an
    empty list. Items keep their case and inner characters.
    """
    items = F.regexp_extract_all(text, F.lit(r"'([^']*)'"), F.lit(1))
    return F.coalesce(items, F.array().cast("array<string>"))


def pad_protocol_list(items: Column, size: int = config.TOP_K) -> Column:
    """Extend a list with ``''`` to ``size`` entries; null becomes all ``''``; never cut."""
    base = F.coalesce(items, F.array().cast("array<string>"))
    return F.concat(base, F.array_repeat(F.lit(""), F.greatest(F.lit(0), F.lit(size) - F.size(base))))


def slot_columns(protocols: Column, internal_protocols: Column) -> list[Column]:
    """Ten rank slots from two padded lists."""
    return [F.get(protocols, i).alias(s) for i, s in enumerate(PROTOCOL_SLOTS)] + [
        F.get(internal_protocols, i).alias(s) for i, s in enumerate(INTERNAL_PROTOCOL_SLOTS)
    ]


def window_slots(windows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Slots of rows holding ``Top_5_protocols`` and ``Top_5_internal_protocols`` arrays."""
    return windows.select(
        *keys, *slot_columns(pad_protocol_list(F.col(TOP_LISTS[0])), pad_protocol_list(F.col(TOP_LISTS[1])))
    )


def labelled_slots(rows: DataFrame, keys: tuple[str, ...] = LINE_KEY) -> DataFrame:
    """Slots of labelled rows whose lists are stored as text."""
    return rows.select(
        *keys,
        *slot_columns(
            pad_protocol_list(parse_protocol_list(F.col(TOP_LISTS[0]))),
            pad_protocol_list(parse_protocol_list(F.col(TOP_LISTS[1]))),
        ),
    )


def slot_pairs(slots: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per row and slot: ``slot``, ``value``."""
    entries = F.array(*[F.struct(F.lit(s).alias("slot"), F.col(s).alias("value")) for s in SLOTS])
    return slots.select(*keys, F.explode(entries).alias("e")).select(*keys, "e.slot", "e.value")


def one_hot_name(slot: Column, value: Column) -> Column:
    return F.concat(slot, F.lit("_"), value)


def vocabulary(pairs: DataFrame) -> DataFrame:
    """Distinct ``(slot, value)`` entries of slot pairs."""
    return pairs.select("slot", "value").distinct()


def join_vocabulary(pairs_wide: DataFrame, vocab: DataFrame) -> DataFrame:
    """Join rows (one per row, carrying a ``slot`` column) to every vocabulary entry of that slot.

    The vocabulary is broadcast after a count proves it small. Beyond the
    limit each slot is split over salt buckets: rows pick one bucket by hash,
    vocabulary entries are copied to all buckets, so the join keys spread
    over ``VOCABULARY_SALT`` times as many tasks.
    """
    vocab = vocab.withColumnRenamed("value", "vocab_value")
    if vocab.limit(VOCABULARY_BROADCAST_LIMIT + 1).count() <= VOCABULARY_BROADCAST_LIMIT:
        return pairs_wide.join(F.broadcast(vocab), "slot")
    salted_rows = pairs_wide.withColumn("salt", F.pmod(F.xxhash64(*pairs_wide.columns), F.lit(VOCABULARY_SALT)))
    salted_vocab = vocab.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(VOCABULARY_SALT - 1))))
    return salted_rows.join(salted_vocab, ["slot", "salt"]).drop("salt")


def one_hot_long(slots: DataFrame, keys: tuple[str, ...], vocab: DataFrame | None = None) -> DataFrame:
    """One row per row and one-hot column: ``feature``, ``value`` (1 or 0).

    ``vocab`` holds ``(slot, value)`` entries; by default the values the rows
    themselves take. Values compare exactly, case-sensitively.
    """
    pairs = slot_pairs(slots, keys)
    vocab = vocabulary(pairs) if vocab is None else vocab
    joined = join_vocabulary(pairs, vocab)
    return joined.select(
        *keys,
        one_hot_name(F.col("slot"), F.col("vocab_value")).alias("feature"),
        (F.col("value") == F.col("vocab_value")).cast("int").alias("value"),
    )


ONE_HOT_NAME = r"^(i_protocol_[1-5]|protocol_[1-5])_(.*)$"


def manifest_vocabulary(parsed_manifests: DataFrame) -> DataFrame:
    """``(slot, value)`` entries named by one-hot manifest inputs such as ``protocol_2_TLS``.

    Takes parsed manifest lines (normalised ``feature`` names); passing the
    result to :func:`one_hot_long` makes the manifest's names the one-hot
    columns instead of the observed values.
    """
    names = parsed_manifests.filter(F.col("feature").rlike(ONE_HOT_NAME))
    return names.select(
        F.regexp_extract("feature", ONE_HOT_NAME, 1).alias("slot"), F.regexp_extract("feature", ONE_HOT_NAME, 2).alias("value")
    ).distinct()


def split_one_hot_name(name: str) -> tuple[str | None, str | None]:
    """``('protocol_2', 'TLS')`` for ``protocol_2_TLS``; ``(None, None)`` for other names."""
    for slot in sorted(SLOTS, key=len, reverse=True):
        if name.startswith(slot + "_"):
            return slot, name[len(slot) + 1 :]
    return None, None


def numeric_long(rows: DataFrame, keys: tuple[str, ...], features=FEATURES) -> DataFrame:
    """One row per row and numeric feature: ``feature``, ``value`` (double, null kept)."""
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return rows.select(*keys, F.explode(entries).alias("e")).select(*keys, "e.feature", "e.value")


def training_matrix(rows: DataFrame) -> DataFrame:
    """Labelled rows as the encoded numeric table, long form.

    Columns are the 33 features (value as read) and a one-hot column for each
    value seen in each slot over all rows.
    """
    numbers = numeric_long(rows, LINE_KEY)
    hot = one_hot_long(labelled_slots(rows), LINE_KEY).select(*LINE_KEY, "feature", F.col("value").cast("double"))
    return numbers.unionByName(hot)


def fill_missing(long_rows: DataFrame) -> DataFrame:
    """Missing values (null or NaN) become 0; nothing else changes."""
    v = F.col("value")
    return long_rows.withColumn("value", F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v))


def vocabulary_usage(window_slots_df: DataFrame, training_slots_df: DataFrame) -> DataFrame:
    """Where each ``(slot, value)`` was seen: windows and training rows, with counts."""
    w = slot_pairs(window_slots_df, ()).groupBy("slot", "value").agg(F.count(F.lit(1)).alias("windows"))
    t = slot_pairs(training_slots_df, ()).groupBy("slot", "value").agg(F.count(F.lit(1)).alias("training_rows"))
    both = w.join(t, ["slot", "value"], "full_outer")
    return both.select(
        "slot",
        "value",
        one_hot_name(F.col("slot"), F.col("value")).alias("feature"),
        F.col("training_rows").isNotNull().alias("in_training"),
        F.col("windows").isNotNull().alias("in_windows"),
        F.coalesce(F.col("windows"), F.lit(0)).alias("windows"),
        F.coalesce(F.col("training_rows"), F.lit(0)).alias("training_rows"),
    )


def label_split(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Each labelled row's trimmed label and its class index, null for an unknown label."""
    lookup = classes.select(F.col("label"), F.col("class_index"))
    return rows.select(*LINE_KEY, F.col("class").alias("label")).join(broadcast_if_small(lookup), "label", "left").select(
        *LINE_KEY, "label", "class_index"
    )
