"""Mix the sources of a corpus to target weights by systematic sampling.

Each source gets a target number of words. Its documents' expected copies are
summed up in order of size, one random offset is added to the running sum, and a
document is emitted once for every whole number that its stretch of the sum
crosses. In order of size the words taken stay close to the target.

The running sum is made in three steps, so that a source holding most of the
corpus is still spread over many tasks: over size classes, over blocks within a
class, and over the documents within a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.session import materialize

#: Copies are summed in units of 1e-8, so that sums in any order agree exactly.
UNIT = 100_000_000
#: Documents that a block holds on average, however large the corpus is.
BLOCK_ROWS = 200_000
LEAST_BLOCKS = 64
#: Targets of so many sources take a few megabytes and are sent to all tasks.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    begins_with_word = F.regexp_replace(text, r"^[\x20\x09-\x0D]+", "")
    one_each = F.regexp_replace(begins_with_word, r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "w")
    return F.coalesce(F.length(one_each), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_copies: float) -> DataFrame:
    """Add the target of each source to `sizes`, which has one row (source, source_size) per source.

    The sources take the weights in turn by code point, null last, and split
    `share` times all words by weight. No target exceeds `most_copies` times its
    source; what a full source can't take is split among the others by weight
    again. With the sources in order of the level at which each is full, the
    final level follows from one running sum.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    others = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    in_turn = F.array(*[F.lit(float(w)) for w in weights])
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", F.get(in_turn, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("limit", F.col("source_size") * F.lit(float(most_copies)))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("level", left / F.sum("weight").over(others))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
        .select("source", "source_size", "target")
    )


def systematic_sample(docs: DataFrame, counts: DataFrame, seed: int) -> DataFrame:
    """Add `copies` to documents that have a source_key, size_class, block and `expected` copies in UNITs.

    `counts` has one row per source_key, size_class and block with the sum of
    its expected copies, `total`.
    """
    key = ["source_key", "size_class", "block"]
    in_classes = counts.groupBy(*key[:2]).agg(F.sum("total").alias("total"))
    earlier = (Window.unboundedPreceding, -1)
    by_class = Window.partitionBy("source_key").orderBy("size_class").rowsBetween(*earlier)
    by_block = Window.partitionBy(*key[:2]).orderBy("block").rowsBetween(*earlier)
    in_classes = in_classes.select(*key[:2], F.coalesce(F.sum("total").over(by_class), F.lit(0)).alias("class_begins"))
    in_blocks = counts.select(*key, F.coalesce(F.sum("total").over(by_block), F.lit(0)).alias("block_begins"))
    begins = in_blocks.join(in_classes, key[:2])

    by_size = Window.partitionBy(*key).orderBy("size", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source_key"), F.lit(UNIT))
    return (
        docs.withColumn("upto", F.sum("expected").over(by_size))
        .join(begins, key)
        .withColumn("end", F.col("class_begins") + F.col("block_begins") + F.col("upto") + offset)
        .withColumn("copies", F.expr(f"end div {UNIT} - (end - expected) div {UNIT}"))
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most_copies: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How often each document is taken, so that each source's words come near its target.

    Returns one row for each row of `docs`: doc_id, size (words), source_size,
    target, copies, and `document`, the row with all its columns. A null text
    has no words; a null source is a source of its own; rows with equal ids are
    sampled each by itself; an empty table gives no rows. Runs over the same
    rows with the same seed agree.
    """
    blocks = max(LEAST_BLOCKS, -(-docs.count() // BLOCK_ROWS))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("document"))
    sized = sized.withColumns(
        {
            "source_key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
            "size_class": F.when(F.col("size") > 0, F.floor(4 * F.log2(F.col("size").cast("double")))).otherwise(-1),
            "block": F.pmod(F.xxhash64("doc_id", "size"), F.lit(blocks)),
        }
    )
    in_blocks = sized.groupBy("source_key", "size_class", "block")
    in_blocks = materialize(in_blocks.agg(F.max("source").alias("source"), F.sum("size").alias("words"), F.count("*").alias("docs")))

    by_source = in_blocks.groupBy("source").agg(F.sum("words").alias("source_size"))
    goals = materialize(
        targets(by_source, weights, share, most_copies).select(
            F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
            "source_size",
            "target",
            F.coalesce(F.round(F.try_divide("target", "source_size") * UNIT), F.lit(0)).cast("long").alias("expected"),
        )
    )
    if goals.count() <= BROADCAST_SOURCES:
        goals = F.broadcast(goals)
    counts = in_blocks.join(goals, "source_key")
    counts = counts.select("source_key", "size_class", "block", (F.col("docs") * F.col("expected")).alias("total"))
    taken = systematic_sample(sized.join(goals, "source_key"), counts, seed)
    return taken.select("doc_id", "size", "source_size", "target", "copies", "document")


def emit_copies(mixed: DataFrame) -> DataFrame:
    """The mixed corpus: each document's own row, as often as it is taken."""
    return mixed.filter("copies > 0").select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents to 150% of their words takes, sources weighing 3, 1, 2 in turn."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
