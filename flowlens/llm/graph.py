"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as rows (node, component).

    `links` has nodes a and b; direction, repeats and loops don't matter. In turn,
    every node's larger neighbours and its smaller ones are linked to its smallest
    neighbour instead, until each component is a star. The number of turns grows
    with the logarithm of a component's width, and no step gathers a node's
    neighbours in one place.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    stars = materialize(stars)
    before, now = None, _state(stars)
    while now != before:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("b", "m").filter("b != m").union(least).toDF("a", "b").distinct()
        stars = materialize(small)
        before, now = now, _state(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
