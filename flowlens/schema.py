"""Column names and schemas of the packet and feature tables."""

from __future__ import annotations

from pyspark.sql import types as T

WINDOW_KEY = ("capture_id", "window_start")
PACKET_KEY = ("capture_id", "frame_no")
LINE_KEY = ("source_file", "line_no")

PACKET_COLUMNS = (
    "capture_id",
    "frame_no",
    "ts",
    "protocol",
    "src_address",
    "dst_address",
    "src_port",
    "dst_port",
    "length",
    "http_method",
    "http_response",
)

PACKET_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.StringType()),
        T.StructField("frame_no", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("src_address", T.StringType()),
        T.StructField("dst_address", T.StringType()),
        T.StructField("src_port", T.IntegerType()),
        T.StructField("dst_port", T.IntegerType()),
        T.StructField("length", T.LongType()),
        T.StructField("http_method", T.StringType()),
        T.StructField("http_response", T.StringType()),
    ]
)

# The 33 numeric window features, in the column order of the feature rows.
FEATURES = (
    "All_pairs_count",
    "Internal_pairs_count",
    "Pairs_ratio",
    "All_src_add_count",
    "All_dst_add_count",
    "All_src_ports_count",
    "All_dst_ports_count",
    "Ports_ratio",
    "All_packets_sum",
    "Internal_packets_sum",
    "All_packets_count",
    "All_small_packet_count",
    "Internal_packets_count",
    "ARP_count",
    "Internal_TCP_count",
    "SSH_count",
    "HTTP_5xx_count",
    "HTTP_4xx_count",
    "Other_HTTP_count",
    "Dst_src_address_ratio",
    "Packet_count_ratio",
    "Packet_sum_ratio",
    "Small_packet_ratio",
    "ARP_packet_ratio",
    "TCP_packet_ratio",
    "SSH_packet_ratio",
    "All_packets_mean",
    "Internal_packets_mean",
    "Avg_packet_count_per_src_add",
    "Avg_packet_count_per_dst_add",
    "Avg_packet_count_per_src_port",
    "Avg_packet_count_per_dst_port",
    "Avg_packet_count_per_pair",
)

# Features that are counts or byte sums: 0 in an empty window.
COUNT_FEATURES = tuple(f for f in FEATURES if f.endswith("_count") or f.endswith("_sum"))

TOP_LISTS = ("Top_5_protocols", "Top_5_internal_protocols")

# Rank slots of the two top-protocol lists, in one-hot naming order.
PROTOCOL_SLOTS = tuple(f"protocol_{k}" for k in range(1, 6))
INTERNAL_PROTOCOL_SLOTS = tuple(f"i_protocol_{k}" for k in range(1, 6))
SLOTS = PROTOCOL_SLOTS + INTERNAL_PROTOCOL_SLOTS
