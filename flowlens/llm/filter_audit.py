"""How text filters interact: what each removes in every order in which they can be applied.

A document counts only through the set of filters that it fails. So the documents are
first counted by that set, one cell for each, and then each cell is folded through all
orders at once; the elementwise sums over a part's cells are the audit.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.scratch import Scratch

#: The filters in the order of their bits; the last one needs the other documents.
FILTERS = "ABCDE"
#: ASCII white space other than the space.
OTHER_SPACE = "\t\n\x0b\x0c\r"


def failed_by_text(text: Column, words: Column) -> Column:
    """Bits of the filters that a text fails by itself: few words, repeated words, capitals, odd signs."""
    count, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = [count < 100, distinct * 100 < count * 80, capitals * 100 > F.length(text) * 10, text.rlike("[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part (their language) and failed filters: (part, failed, rows, good, toxic).

    The copy filter fails all rows of equal texts but the one with the smallest
    doc_id, whatever their parts. Null texts are empty and a null language is the
    empty one. Rows without a doc_id come after those with one; of rows that repeat
    a doc_id and text, all but one are copies. Of repeated labels the larger one counts.
    """
    text = F.coalesce("text", F.lit(""))
    spaced = text
    for c in OTHER_SPACE:
        spaced = F.replace(spaced, F.lit(c), F.lit(" "))
    docs = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), F.array_remove(F.split(spaced, " "), "").alias("words"))
    facts = docs.select("doc_id", "part", failed_by_text(F.col("text"), F.col("words")).alias("failed"), F.unhex(F.md5("text")).alias("digest"))
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    facts = facts.join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"])

    cell = ["part", "failed", "good", "toxic"]
    scratch = Scratch(docs.sparkSession, "filter_audit")
    by_text = facts.groupBy("digest", *cell).agg(F.count("*").alias("rows"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("first"))
    by_text = scratch.write(by_text)
    # All rows count as copies; then each text's first row is taken back.
    copy = 1 << FILTERS.index("E")
    firsts = by_text.groupBy("digest").agg(F.min(F.struct("first", *cell)).alias("first")).select("first.*")
    firsts = firsts.groupBy(*cell).count()
    copies = by_text.groupBy(*cell).agg(F.sum("rows").alias("rows")).withColumn("failed", F.col("failed") + copy)
    taken_back = firsts.select("part", (F.col("failed") + copy).alias("failed"), "good", "toxic", (-F.col("count")).alias("rows"))
    cells = copies.unionByName(taken_back).unionByName(firsts.withColumnRenamed("count", "rows")).groupBy("part", "failed")
    return cells.agg(F.sum("rows").alias("rows"), *[F.sum(F.when(F.col(c), F.col("rows")).otherwise(0)).alias(c) for c in ("good", "toxic")])


def audit_orders(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of every order, from cells (part, failed, rows, good, toxic).

    One row per part, filter_order and step: documents kept after the step, removed
    in it, redundant (failing its filter but removed earlier) and unique_fails
    (failing no other filter), good_lost and toxic_lost among the removed, and
    shapley, what the filter removes summed over all orders.
    """
    orders = list(permutations(range(len(filters))))
    fails = F.array(*[F.col("failed").bitwiseAND(1 << i) != 0 for i in range(len(filters))])
    cells = cells.withColumn("fails", fails).withColumn("alone", F.bit_count("failed") == 1)

    def removed_at(order: Column) -> Column:
        """The step that removes the cell: counted down while it passes, turned positive when it fails."""
        end = F.aggregate(order, F.lit(0), lambda at, f: F.when(at > 0, at).when(F.get("fails", f), 1 - at).otherwise(at - 1))
        return F.when(end > 0, end).otherwise(len(filters) + 1)

    def at_step(at: Column, f: Column, step: Column) -> Column:
        def counted(condition: Column, what: str = "rows") -> Column:
            return F.when(condition, F.col(what)).otherwise(F.lit(0))

        return F.struct(
            f.alias("f"),
            counted(step < at).alias("kept"),
            counted(step == at).alias("removed"),
            counted(F.get("fails", f) & (step > at)).alias("redundant"),
            counted(F.get("fails", f) & F.col("alone")).alias("unique_fails"),
            counted(step == at, "good").alias("good_lost"),
            counted(step == at, "toxic").alias("toxic_lost"),
        )

    folded = F.transform(F.lit([list(o) for o in orders]), lambda order: F.struct(order.alias("order"), removed_at(order).alias("at")))
    steps = F.transform(folded, lambda o: F.transform(o["order"], lambda f, i: at_step(o["at"], f, i + 1)))
    rows = cells.select("part", F.posexplode(F.flatten(steps)).alias("place", "s")).select("part", "place", "s.*")
    sums = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    merged = rows.groupBy("part", "place", "f").agg(*[F.sum(c).alias(c) for c in sums])
    overall = merged.groupBy("part", "f").agg(F.sum("removed").alias("shapley"))
    names = F.lit(["".join(filters[f] for f in o) for o in orders])
    return merged.join(overall, ["part", "f"]).select(
        "part",
        F.get(names, F.floor(F.col("place") / len(filters)).cast("int")).alias("filter_order"),
        (F.col("place") % len(filters) + 1).cast("int").alias("step"),
        *sums,
        "shapley",
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of five text filters over all documents, by language."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return audit_orders(failure_cells(docs, labels))
