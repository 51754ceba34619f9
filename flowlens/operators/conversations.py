"""Conversations between hosts: who talked with whom, when and how much."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions import columns as C
from flowlens.operators.packets import distinct_packets
from flowlens.operators.windows import with_window

COLUMNS = ("ts", "protocol", "src_address", "dst_address", "dst_port", "length")


def host_conversations(packets: DataFrame, pause: int = 300) -> DataFrame:
    """One row per conversation: packets between two addresses, each at most `pause` seconds after the one before.

    Packets within one slot of `pause` seconds always belong together. So packets are summed
    up by slot first, and only slots are put in order: two hosts that exchange a third of all
    packets cost one task no more than a row for each of their slots.
    """
    pair = ["capture_id", "low", "high"]
    src, dst = F.col("src_address"), F.col("dst_address")
    sent = with_window(distinct_packets(packets, COLUMNS), pause).withColumns({"low": F.least(src, dst), "high": F.greatest(src, dst)})
    parts = sent.groupBy(*pair, "window_start", "src_address", "dst_port", "protocol").agg(
        F.count("*").alias("n"),
        F.sum("length").alias("size"),
        F.max("ts").alias("last"),
        F.min(F.struct(F.col("ts").alias("started"), "frame_no", src.alias("opener"), dst.alias("peer"))).alias("first"),
    )
    slots = parts.groupBy(*pair, "window_start").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_time = Window.partitionBy(*pair).orderBy("window_start")
    goes_on = F.col("first.started") <= F.lag("last").over(in_time) + C.interval_seconds(pause)
    begins = F.when(~F.coalesce(goes_on, F.lit(False)), F.col("first"))
    slots = slots.withColumn("begins", begins).withColumn("begun", F.last("begins", ignorenulls=True).over(in_time))

    whole = parts.join(slots.select(*pair, "window_start", "begun"), [*pair, "window_start"])
    by_opener = F.col("src_address") == F.col("begun.opener")
    key = ["capture_id", *[F.col(f"begun.{c}").alias(c) for c in ("opener", "peer", "started")]]
    return whole.groupBy(*key).agg(
        F.max("last").alias("ended"),
        F.sum("n").alias("packets"),
        F.sum("size").alias("bytes"),
        F.sum(F.when(by_opener, F.col("n"))).alias("opener_packets"),
        F.sum(F.when(by_opener, F.col("size"))).alias("opener_bytes"),
        F.count_distinct(F.when(by_opener, F.col("dst_port"))).alias("peer_ports"),
        F.sort_array(F.collect_set("protocol")).alias("protocols"),
    )
