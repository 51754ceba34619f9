"""The tree of prefixes that conversations share, for reuse of computed context.

Each turn is hashed, and a prefix is known by a digest of its turns. Conversations are
first grouped by whole blocks of turns. Where all conversations that enter a block also
leave it together, one of them stands for all nodes inside; only blocks in which
siblings part are grouped turn by turn.

Every node belongs to its smallest conversation, so the nodes of one conversation form
a chain down to its end. A sum over a subtree is then the sum over the node's
conversations of what lies further down their own chains, which takes no walk up the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.scratch import Scratch
from flowlens.operators.joins import broadcast_if_small

BLOCK_TURNS = 4
#: The two halves of a prefix's digest.
DIGEST = ["p1", "p2"]
PARENT = ["parent1", "parent2"]
START = ["start1", "start2"]
NOTHING = hashlib.sha256(b"").hexdigest()


def prefixes(turns: DataFrame, ids: DataFrame, block: int) -> DataFrame:
    """A row for each conversation and depth, from 0: digests of the prefix, of its parent and of what came before its block."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    hashed = turns.filter("conv_id is not null").select(
        "conv_id", F.lit(1).alias("is_turn"), "turn", F.xxhash64(role, text).alias("h1"), F.xxhash64(text, role, F.lit(1)).alias("h2"), F.length(text).alias("chars")
    )
    nothing = [F.lit(0).alias("is_turn"), F.lit(None).alias("turn"), *[F.lit(0).cast("long").alias(h) for h in ("h1", "h2")], F.lit(0).alias("chars")]
    rows = hashed.unionByName(ids.select("conv_id", *nothing))
    in_order = Window.partitionBy("conv_id").orderBy("is_turn", "turn", "h1", "h2")
    upto, before = in_order.rowsBetween(Window.unboundedPreceding, 0), in_order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("depth", F.row_number().over(in_order) - 1)
    rows = rows.withColumns({p: F.bit_xor(F.xxhash64(h, "depth")).over(upto) for p, h in zip(DIGEST, ("h1", "h2"))})
    block_ends = F.col("depth") % block == 0
    return rows.select(
        "conv_id",
        "depth",
        "chars",
        *DIGEST,
        *[F.lag(p).over(in_order).alias(q) for p, q in zip(DIGEST, PARENT)],
        *[F.last(F.when(block_ends, F.col(p)), ignorenulls=True).over(before).alias(s) for p, s in zip(DIGEST, START)],
        F.lead("depth").over(in_order).isNull().alias("is_end"),
        F.floor((F.col("depth") - 1) / block).cast("int").alias("block"),
    )


def shared_nodes(rows: DataFrame, block: int, scratch: Scratch) -> DataFrame:
    """One row for each distinct prefix, with its smallest conversation and their number."""
    leaving = rows.filter(f"block > 0 and (is_end or depth % {block} = 0)")
    left_by = F.struct(*DIGEST, "depth")
    entered = leaving.groupBy(*START, "block").agg(F.min("conv_id").alias("first"), F.count("*").alias("n_convs"), F.min(left_by).alias("lo"), F.max(left_by).alias("hi"))
    entered = scratch.write(entered.withColumn("together", F.col("lo") == F.col("hi")).drop("lo", "hi"))

    one_for_all = entered.filter("together").select(F.col("first").alias("conv_id"), "block", "n_convs")
    columns = ["conv_id", "depth", "chars", *DIGEST, *PARENT, "n_convs"]
    inside = rows.join(one_for_all, ["conv_id", "block"]).select(*columns)
    parting = rows.join(broadcast_if_small(entered.filter("not together").select(*START, "block")), [*START, "block"], "left_semi")
    # All conversations enter the first block.
    parting = parting.unionByName(rows.filter("block <= 0"))
    own = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.first(c).alias(c) for c in ("chars", *PARENT)]]
    return scratch.write(inside.unionByName(parting.groupBy(*DIGEST, "depth").agg(*own).select(*columns)))


def end_digests(rows: DataFrame) -> DataFrame:
    """SHA-256 of the ids, in order and joined by commas, of the conversations that end with each prefix.

    The ids pass by in order, however many there are; none are gathered.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        for batch in batches:
            if not len(batch):
                continue
            p1, p2, ids = (batch[c].to_numpy() for c in (*DIGEST, "conv_id"))
            begins = np.flatnonzero(np.concatenate(([True], (p1[1:] != p1[:-1]) | (p2[1:] != p2[:-1]))))
            done = []
            for begin, end in zip(begins, [*begins[1:], len(ids)]):
                text = ",".join(map(str, ids[begin:end])).encode()
                if (p1[begin], p2[begin]) == key:
                    running.update(b"," + text)
                    continue
                if key is not None:
                    done.append((*key, running.hexdigest()))
                key, running = (p1[begin], p2[begin]), hashlib.sha256(text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*DIGEST, "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*key, running.hexdigest())], [*DIGEST, "ends_sha256"])

    ends = rows.filter("is_end").select(*DIGEST, "conv_id").repartition(*DIGEST).sortWithinPartitions(*DIGEST, "conv_id")
    return ends.mapInArrow(digest, "p1 bigint, p2 bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text), the empty one included.

    `turns` has an integer conv_id, turn, role and text; turns are taken in order of
    `turn`, null first, and a null role or text is empty. `conversations` (conv_id)
    adds those that have no turns. Rows without a conv_id are left out; equal turn
    numbers of one conversation are put into a fixed order. Without conversations there
    are no nodes.

    Returns conv_id (the node's smallest conversation), depth, parent_conv_id, n_convs,
    n_children, n_leaves and saved_tokens (the characters of the last turn that all but
    one conversation save, summed) over the node's subtree, and ends_sha256 of the
    conversations that end here.
    """
    scratch = Scratch(turns.sparkSession, "conversation_trie")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    rows = scratch.write(prefixes(turns, ids.filter("conv_id is not null").distinct(), block))
    nodes = shared_nodes(rows, block, scratch)

    children = nodes.filter("depth > 0").groupBy(*PARENT).agg(F.count("*").alias("n_children")).toDF(*DIGEST, "n_children")
    nodes = nodes.join(children, DIGEST, "left").na.fill(0, ["n_children"])
    nodes = nodes.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("chars")})
    sums = ["n_leaves", "saved_tokens"]
    downward = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    nodes = scratch.write(nodes.withColumns({c: F.sum(c).over(downward) for c in sums}))

    # What other conversations' chains add to the nodes that they hang from.
    chains = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), *[F.max(c).alias(c) for c in sums])
    added = rows.select("conv_id", "depth", *DIGEST).join(chains, "conv_id").filter("depth < top")
    added = added.groupBy(*DIGEST).agg(*[F.sum(c).alias(f"{c}_added") for c in sums])
    parents = nodes.select(*[F.col(p).alias(q) for p, q in zip(DIGEST, PARENT)], F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(added, DIGEST, "left").join(end_digests(rows), DIGEST, "left").join(parents, PARENT, "left")
    return found.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        *[(F.col(c) + F.coalesce(f"{c}_added", F.lit(0))).alias(c) for c in sums],
        F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"),
    )
