"""Find near duplicates among vectors by binary codes learned with iterative quantisation.

A rotation of the vectors' main directions is learned so that the signs of the
rotated coordinates lose little and split the vectors evenly. Vectors at a small
angle then differ in few bits of their codes. The code is cut into parts, each with
a hash table of its own; codes that differ in few bits agree in at least one part
but for two bits. Pairs found there are compared by the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.graph import components
from flowlens.session import materialize

#: Bits of a code, and of the part of it that one table is keyed by.
BITS, PART = 64, 16
#: Up to so many vectors of one length are too few to learn from; all of their pairs are compared.
FEW = 500


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of unit length."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def by_length(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Each vector length that occurs, and its rows."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        yield length, np.flatnonzero(lengths == length)


def learn_rotation(vectors: np.ndarray, bits: int = BITS, turns: int = 50, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The mean and the projection whose signs make a code (iterative quantisation).

    The main directions are rotated; in turn, the signs are taken for the given
    rotation and the best rotation for the given signs. If there are fewer
    directions than bits, further rotations give the rest.
    """
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    _, _, directions = np.linalg.svd(centred, full_matrices=False)
    main = centred @ directions.T
    rng, parts, left = np.random.default_rng(seed), [], bits
    while left > 0:
        rotation, _ = np.linalg.qr(rng.normal(size=(main.shape[1],) * 2))
        for _ in range(turns):
            u, _, v = np.linalg.svd(np.sign(main @ rotation).T @ main)
            rotation = (u @ v).T
        parts.append((directions.T @ rotation)[:, :left])
        left -= parts[-1].shape[1]
    return mean, np.concatenate(parts, axis=1)


def encode(vectors: DataFrame, rotations: dict[int, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Add the code to rows with a vector, by the mean and projection for its length."""

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                codes = np.zeros(len(batch), np.int64)
                for length, rows in by_length(batch["vector"]):
                    mean, projection = rotations[length]
                    signs = (matrix(batch["vector"].take(pa.array(rows))) - mean) @ projection > 0
                    codes[rows] = np.packbits(signs, axis=1, bitorder="little").view(np.int64)[:, 0]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes)], [*batch.schema.names, "code"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(code, f"{fields}, code bigint")


def _part(code: str, table: str) -> str:
    return f"(shiftrightunsigned({code}, {table} * {PART}) & {(1 << PART) - 1})"


def candidate_pairs(codes: DataFrame, radius: int = 18) -> DataFrame:
    """Pairs (a, b) of ids of one label and length whose codes differ in `radius` bits at most, and in two within one part.

    Each code is filed in every table under its part and under all parts that differ
    in one bit, so that two parts differing in two bits still meet. Only the first
    table and the smallest key at which a pair meets count.
    """
    tables, flips = F.sequence(F.lit(0), F.lit(BITS // PART - 1)), F.sequence(F.lit(-1), F.lit(PART - 1))
    filed = codes.withColumn("table", F.explode(tables)).withColumn("flip", F.explode(flips))
    filed = filed.withColumn("key", F.expr(f"{_part('code', 'table')} ^ if(flip < 0, 0L, shiftleft(1L, flip))"))
    x, y = filed.alias("x"), filed.alias("y")
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("label", "length", "table", "key")]
    differ = F.expr(f"bit_count(x.code ^ y.code) <= {radius}")
    earlier = " and ".join(f"(x.table <= {t} or bit_count({_part('x.code ^ y.code', str(t))}) > 2)" for t in range(BITS // PART))
    # Equal parts meet at 17 keys, others at two: there x is filed as it is, or both are changed in one bit.
    one_key = (F.col("x.flip") < 0) | ((F.col("y.flip") >= 0) & (F.col("x.flip") < F.col("y.flip")))
    pairs = x.join(y, [*same, F.col("x.id") != F.col("y.id"), one_key, differ, F.expr(earlier)])
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def close_pairs(pairs: DataFrame, vectors: DataFrame, least_cosine: float) -> DataFrame:
    """The pairs whose original vectors have at least the given cosine."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cosine = np.zeros(len(batch))
                for _, rows in by_length(batch["vector_a"]):
                    a, b = (matrix(batch[c].take(pa.array(rows))) for c in ("vector_a", "vector_b"))
                    cosine[rows] = np.einsum("ij,ij->i", a, b)
                close = pa.array(cosine >= least_cosine)
                yield pa.RecordBatch.from_arrays([batch[c].filter(close) for c in ("a", "b")], ["a", "b"])

    for end in ("a", "b"):
        pairs = pairs.join(vectors.select(F.col("id").alias(end), F.col("vector").alias(f"vector_{end}")), end)
    return pairs.mapInArrow(compare, "a bigint, b bigint")


def link_vectors(vectors: DataFrame, least_cosine: float = 0.93, learn_from: int = 20_000) -> DataFrame:
    """Links between vectors of one label and length whose cosine is at least `least_cosine`.

    The codes of each length are learned from a fixed choice of `learn_from` vectors and cover all.
    Returns one row for each row of `vectors` (vec_id, embedding, label): vec_id,
    n_links (other rows linked directly), component_id (smallest vec_id reachable)
    and kept (whether that is its own). Rows without a label and vectors that are
    null, zero or not finite link with nothing.
    Equal vectors are compared once for all of them.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("id", F.when(usable, F.xxhash64("label", "vector")))
    distinct = rows.filter("id is not null").groupBy("id", "label")
    distinct = materialize(distinct.agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")))

    sized = distinct.select("id", "label", "vector", F.size("vector").alias("length"))
    lengths = {r["length"]: r["count"] for r in sized.groupBy("length").count().collect()}
    few, many = [n for n, count in lengths.items() if count <= FEW], [n for n, count in lengths.items() if count > FEW]
    x, y = (sized.filter(F.col("length").isin(few)).select("id", "label", "length").alias(side) for side in "xy")
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("label", "length")]
    pairs = x.join(y, [*same, F.col("x.id") < F.col("y.id")]).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    if many:
        rotations = {}
        for n in many:
            sample = sized.filter(F.col("length") == n).orderBy("id").limit(learn_from).select("vector").toArrow()["vector"]
            rotations[n] = learn_rotation(matrix(sample.combine_chunks()))
        codes = materialize(encode(sized.filter(F.col("length").isin(many)), rotations).drop("vector"))
        pairs = candidate_pairs(codes).union(pairs) if few else candidate_pairs(codes)
    links = materialize(close_pairs(pairs, distinct, least_cosine))
    ends = links.union(links.select("b", "a")).toDF("id", "other")
    others = ends.join(distinct.select(F.col("id").alias("other"), "copies"), "other").groupBy("id").agg(F.sum("copies").alias("linked"))
    groups = distinct.join(components(links).withColumnRenamed("node", "id"), "id", "left")
    groups = groups.withColumn("component", F.coalesce("component", "id"))
    firsts = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    facts = groups.join(firsts, "component").join(others, "id", "left")
    facts = facts.select("id", "component_id", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))

    linked = rows.filter("id is not null").select("vec_id", "id").join(facts, "id").select("vec_id", "n_links", "component_id")
    alone = rows.filter("id is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
