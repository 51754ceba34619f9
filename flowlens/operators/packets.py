"""Packet-level steps: building the flat packet table and filtering packets.

Every function takes and returns a DataFrame, so they chain with
``DataFrame.transform``. Copies of a packet (rows equal in capture and frame
number) count once; :func:`distinct_packets` removes them with one hash
aggregate whose key includes ``(capture_id, frame_no)``, a key that spreads
even a capture holding a third of all rows over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens import config
from flowlens.functions import columns as C
from flowlens.schema import PACKET_KEY, PACKET_SCHEMA

# Packets that one task compares and sums up, which bounds its memory however large the table is.
TASK_PACKETS = 100_000
# Tasks of one shuffle at most, unless the session is set to more.
MOST_TASKS = 20_000


def spread(packets: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Shuffle ``rows`` packets by ``keys`` to tasks of about ``TASK_PACKETS`` each.

    The number of tasks is set here because adaptive execution sizes them by
    compressed bytes, and packets take many times that in memory.
    """
    spark = packets.sparkSession
    most = max(MOST_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tasks = max(spark.sparkContext.defaultParallelism, -(-rows // TASK_PACKETS))
    return packets.repartition(min(tasks, most), *keys)


def distinct_packets(df: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``(capture_id, frame_no)``; copies are identical rows.

    Because copies are identical, a hash ``distinct`` over the projected
    columns (the packet key among them) removes them exactly, without the sort
    that keyed deduplication of text columns would need.
    """
    if columns is not None:
        keep = list(PACKET_KEY) + [c for c in columns if c not in PACKET_KEY]
        df = df.select(*keep)
    return df.distinct()


def highest_layers(frames: DataFrame) -> DataFrame:
    """Protocol label of each dissected frame."""
    return frames.select(*PACKET_KEY, C.highest_layer(F.col("layers")).alias("protocol")).distinct()


def transport_ports(frames: DataFrame) -> DataFrame:
    """TCP ports when the frame has TCP, else UDP ports, else nulls."""
    ports = F.coalesce(F.col("tcp"), F.col("udp"))
    return frames.select(
        *PACKET_KEY,
        ports.getField("srcport").alias("src_port"),
        ports.getField("dstport").alias("dst_port"),
    ).distinct()


def http_fields(frames: DataFrame) -> DataFrame:
    """HTTP request method and response code, ``''`` when absent, kept verbatim."""
    return frames.select(
        *PACKET_KEY,
        F.coalesce(F.col("http.request_method"), F.lit("")).alias("http_method"),
        F.coalesce(F.col("http.response_code"), F.lit("")).alias("http_response"),
    ).distinct()


def packet_table(frames: DataFrame) -> DataFrame:
    """Flat packet table from dissected frames, one row per packet.

    Frames are counted first, and copies are dropped in tasks of bounded size.
    """
    ports = F.coalesce(F.col("tcp"), F.col("udp"))
    packets = frames.select(
        "capture_id",
        "frame_no",
        "ts",
        C.highest_layer(F.col("layers")).alias("protocol"),
        F.col("source").alias("src_address"),
        F.col("destination").alias("dst_address"),
        ports.getField("srcport").alias("src_port"),
        ports.getField("dstport").alias("dst_port"),
        C.strip_space(F.col("length")).try_cast("bigint").alias("length"),
        F.coalesce(F.col("http.request_method"), F.lit("")).alias("http_method"),
        F.coalesce(F.col("http.response_code"), F.lit("")).alias("http_response"),
    )
    return spread(packets, frames.count(), *PACKET_KEY).distinct()


def write_packet_table(packets: DataFrame, path: str) -> None:
    """Land a packet table as Parquet partitioned by the date of ``ts``.

    ``path`` must not exist yet: a table is never written over. The
    ``rebalance`` hint gathers each day and capture into few, well-sized
    files; adaptive execution splits a capture holding a third of all rows
    over several tasks instead of one.
    """
    (
        packets.withColumn("date", F.to_date(F.col("ts")))
        .hint("rebalance", "date", "capture_id")
        .write.partitionBy("date")
        .parquet(path)
    )


def read_packet_table(spark, path: str) -> DataFrame:
    """A landed packet table; one without packets is read too."""
    return spark.read.schema(PACKET_SCHEMA).parquet(path).select(*PACKET_SCHEMA.names)


def pair_keys(packets: DataFrame) -> DataFrame:
    """Directed pair text of each packet."""
    return packets.select(
        *PACKET_KEY, C.pair_key(F.col("src_address"), F.col("dst_address")).alias("pair")
    ).distinct()


def split_pairs(pairs: DataFrame) -> DataFrame:
    """Source and destination back from pair texts."""
    src, dst = C.pair_parts(F.col("pair"))
    return pairs.select(*PACKET_KEY, src.alias("src"), dst.alias("dst"))


def internal_traffic(packets: DataFrame, prefix: str = config.INTERNAL_PREFIX, loose_dst: bool = False) -> DataFrame:
    """Internal packets: both addresses carry the prefix, or ARP."""
    return distinct_packets(packets).filter(C.is_internal(prefix, loose_dst))


def protocol_filter(packets: DataFrame, name: str = "TCP") -> DataFrame:
    """Packets whose protocol label equals ``name`` exactly."""
    return distinct_packets(packets).filter(F.col("protocol") == F.lit(name))


def small_packets(packets: DataFrame, limit: int = config.SMALL_PACKET_LIMIT) -> DataFrame:
    """Packets strictly shorter than ``limit`` bytes."""
    return distinct_packets(packets).filter(F.col("length") < F.lit(limit))


def http_errors(packets: DataFrame, float_codes_only: bool = False) -> DataFrame:
    """Packets with an HTTP 4xx or 5xx response, tagged with their class."""
    tagged = distinct_packets(packets).withColumn(
        "error_class", C.http_error_class(F.col("http_response"), float_codes_only)
    )
    return tagged.filter(F.col("error_class").isNotNull())


def unusual_http_methods(packets: DataFrame) -> DataFrame:
    """Packets whose request method is neither GET, POST nor empty."""
    return distinct_packets(packets).filter(C.is_unusual_method(F.col("http_method"), config.USUAL_HTTP_METHODS))


def skip_first_packet(packets: DataFrame) -> DataFrame:
    """Drop the packet with the smallest frame number of each capture.

    The first frame numbers are found by a partial aggregate per capture and
    removed with an anti join on the packet key, which the deduplicated
    packets are already partitioned by.
    """
    unique = distinct_packets(packets)
    firsts = unique.groupBy("capture_id").agg(F.min("frame_no").alias("frame_no"))
    return unique.join(firsts, list(PACKET_KEY), "left_anti")


def packet_preview(packets: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` packets by capture and frame number."""
    return distinct_packets(packets).orderBy("capture_id", "frame_no").limit(n)
