"""Approximate distinct counts per window, for port-scan sized windows.

``approx_count_distinct`` keeps a HyperLogLog++ sketch per window instead of
the values themselves, so neither the expansion of exact distinct counts nor
a per-value shuffle is needed: each task merges sketches and only sketches
travel. Copies of a packet do not change a distinct count, so the raw table
is read without deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens import config
from flowlens.functions import columns as C
from flowlens.schema import WINDOW_KEY

# Relative standard deviation of the sketches: 1% keeps the worst window well
# inside a 5% error.
RSD = 0.01
# Ports are 16-bit, so -1 marks a packet without ports as one more value.
NO_PORT = -1


def _windowed(packets: DataFrame, seconds: int) -> DataFrame:
    return packets.withColumn("window_start", C.window_start(F.col("ts"), seconds))


def approx_distinct_ports(packets: DataFrame, seconds: int = config.WINDOW_SECONDS, rsd: float = RSD) -> DataFrame:
    """Estimated distinct source and destination ports per window, null counted once."""
    return _windowed(packets, seconds).groupBy(*WINDOW_KEY).agg(
        F.approx_count_distinct(F.coalesce(F.col("src_port"), F.lit(NO_PORT)), rsd).cast("double").alias("All_src_ports_count"),
        F.approx_count_distinct(F.coalesce(F.col("dst_port"), F.lit(NO_PORT)), rsd).cast("double").alias("All_dst_ports_count"),
    )


def approx_distinct_hosts(packets: DataFrame, seconds: int = config.WINDOW_SECONDS, rsd: float = RSD) -> DataFrame:
    """Estimated distinct directed pairs, source and destination addresses per window."""
    return _windowed(packets, seconds).groupBy(*WINDOW_KEY).agg(
        F.approx_count_distinct(F.struct("src_address", "dst_address"), rsd).cast("double").alias("All_pairs_count"),
        F.approx_count_distinct("src_address", rsd).cast("double").alias("All_src_add_count"),
        F.approx_count_distinct("dst_address", rsd).cast("double").alias("All_dst_add_count"),
    )


def capture_traffic_windows(packets: DataFrame, seconds: int = config.WINDOW_SECONDS, prefix: str = config.INTERNAL_PREFIX) -> DataFrame:
    """Per-window volumes of decoded capture packets; only windows holding a packet.

    Internal: ARP frames, or both addresses carrying the prefix.
    """
    internal = (F.col("ether_type") == 0x0806) | (
        F.col("src_address").startswith(prefix) & F.col("dst_address").startswith(prefix)
    )
    return _windowed(packets, seconds).groupBy(*WINDOW_KEY).agg(
        F.count(F.lit(1)).alias("packets"),
        F.sum("orig_length").alias("bytes"),
        F.count_if(internal).alias("internal_packets"),
        C.null_counted_distinct(F.col("dst_port")).alias("dst_ports"),
    )
