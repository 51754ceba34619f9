"""Per-window traffic features.

Packets are shuffled once, by flow (a protocol between two endpoints within a
window), where copies are dropped and counts and byte totals are summed up.
All numeric features of a window then come from a single
``groupBy(capture_id, window_start).agg(...)`` over flows: sums, and
``count_distinct``, which Catalyst expands into one extra partial-aggregate
stage. Ratios and means are derived afterwards with ``try_divide``. Long flows
are split, so a window with a third of all rows never lands on one task.

The two top-protocol lists come from one count per window and protocol over the
same flows, ranked with ``row_number`` after a repartition by window so that the
ranking window and the list assembly share one exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens import config
from flowlens.config import FeatureOptions
from flowlens.functions import columns as C
from flowlens.operators import packets as P
from flowlens.operators import windows as W
from flowlens.schema import FEATURES, TOP_LISTS, WINDOW_KEY


# Columns the internal-traffic test reads.
_INTERNAL = ("src_address", "dst_address", "protocol")

# What tells one flow of a window from another.
_FLOW = ("protocol", "src_address", "dst_address", "src_port", "dst_port")

# Frame numbers of a capture that one stretch of a flow covers.
STRETCH_FRAMES = 65_536

# Input columns each window aggregate reads (besides capture and time).
AGGREGATE_INPUTS = {
    "All_pairs_count": ("src_address", "dst_address"),
    "Internal_pairs_count": _INTERNAL,
    "All_src_add_count": ("src_address",),
    "All_dst_add_count": ("dst_address",),
    "All_src_ports_count": ("src_port",),
    "All_dst_ports_count": ("dst_port",),
    "All_packets_sum": ("length",),
    "Internal_packets_sum": ("length", *_INTERNAL),
    "All_packets_count": (),
    "All_small_packet_count": ("length",),
    "Internal_packets_count": _INTERNAL,
    "ARP_count": ("protocol",),
    "Internal_TCP_count": _INTERNAL,
    "SSH_count": ("protocol",),
    "HTTP_5xx_count": ("http_response",),
    "HTTP_4xx_count": ("http_response",),
    "Other_HTTP_count": ("http_method",),
    "_internal_src": _INTERNAL,
    "_internal_dst": _INTERNAL,
    "_internal_src_ports": ("src_port", *_INTERNAL),
    "_internal_dst_ports": ("dst_port", *_INTERNAL),
    "_internal_with_src_port": ("src_port", *_INTERNAL),
    "_internal_with_dst_port": ("dst_port", *_INTERNAL),
}

# Aggregates that copies of packets don't change.
DISTINCT_COUNTS = {
    "All_pairs_count",
    "Internal_pairs_count",
    "All_src_add_count",
    "All_dst_add_count",
    "All_src_ports_count",
    "All_dst_ports_count",
    "_internal_src",
    "_internal_dst",
    "_internal_src_ports",
    "_internal_dst_ports",
}

# Ratios and means: numerator and divisor aggregate; null when the divisor is 0.
DERIVED = {
    "Pairs_ratio": ("Internal_pairs_count", "All_pairs_count"),
    "Ports_ratio": ("All_dst_ports_count", "All_src_ports_count"),
    "Dst_src_address_ratio": ("All_dst_add_count", "All_src_add_count"),
    "Packet_count_ratio": ("Internal_packets_count", "All_packets_count"),
    "Packet_sum_ratio": ("Internal_packets_sum", "All_packets_sum"),
    "Small_packet_ratio": ("All_small_packet_count", "All_packets_count"),
    "ARP_packet_ratio": ("ARP_count", "All_packets_count"),
    "TCP_packet_ratio": ("Internal_TCP_count", "Internal_packets_count"),
    "SSH_packet_ratio": ("SSH_count", "All_packets_count"),
    "All_packets_mean": ("All_packets_sum", "All_packets_count"),
    "Internal_packets_mean": ("Internal_packets_sum", "Internal_packets_count"),
    "Avg_packet_count_per_src_add": ("Internal_packets_count", "_internal_src"),
    "Avg_packet_count_per_dst_add": ("Internal_packets_count", "_internal_dst"),
    "Avg_packet_count_per_src_port": ("_internal_with_src_port", "_internal_src_ports"),
    "Avg_packet_count_per_dst_port": ("_internal_with_dst_port", "_internal_dst_ports"),
    "Avg_packet_count_per_pair": ("Internal_packets_count", "Internal_pairs_count"),
}


def aggregates_for(features) -> list[str]:
    """Window aggregates the given features need, in a stable order."""
    needed = set()
    for f in features:
        needed.update(DERIVED.get(f, (f,)))
    return [a for a in AGGREGATE_INPUTS if a in needed]


def inputs_for(aggregates) -> tuple[str, ...]:
    """Packet columns the given aggregates read, besides the key and the time."""
    cols = {c for a in aggregates for c in AGGREGATE_INPUTS[a]}
    return tuple(c for c in ("protocol", "src_address", "dst_address", "src_port", "dst_port", "length",
                             "http_method", "http_response") if c in cols)


def window_flows(
    packets: DataFrame,
    opts: FeatureOptions = config.DEFAULT_OPTIONS,
    aggregates: list[str] | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Distinct packets of each window summed up per flow, a protocol between two endpoints.

    ``aggregates`` limits the packet columns read and compared (the packet key
    and time always stay), so a job needing two features scans two columns;
    copies are identical rows, so comparing fewer columns is still exact.
    Packets are shuffled once, by flow: copies meet there, and what follows
    works on flows. A long flow is split by stretches of frame numbers, so
    none is a hot key; a flow may thus have several rows. Where only distinct
    values count, copies don't matter and are not looked for. Tasks are sized
    by the number of packets: ``rows`` if given, else counted, which is quick
    for a stored table.
    """
    names = list(AGGREGATE_INPUTS) if aggregates is None else aggregates
    columns = inputs_for(names)
    counted = any(name not in DISTINCT_COUNTS for name in names)
    rows = packets.count() if rows is None else rows
    packets = packets.select(*dict.fromkeys(["capture_id", "frame_no", "ts", *columns]))
    flow = [*WINDOW_KEY, *(c for c in _FLOW if c in columns), "stretch"]
    if opts.skip_first:
        packets = P.skip_first_packet(packets)
    packets = W.with_window(packets, opts.window_seconds)
    packets = packets.withColumn("stretch", F.floor(F.col("frame_no") / F.lit(STRETCH_FRAMES)))
    packets = P.spread(packets, rows, *flow)
    if counted and not opts.skip_first and not opts.packets_unique:
        packets = packets.distinct()
    length = F.col("length")
    error = C.http_error_class(F.col("http_response"), opts.float_codes_only)
    sums = {
        "length": {"bytes": F.sum(length), "small": F.count_if(length < F.lit(opts.small_limit))},
        "http_response": {"http_5xx": F.count_if(error == "5xx"), "http_4xx": F.count_if(error == "4xx")},
        "http_method": {"other_http": F.count_if(C.is_unusual_method(F.col("http_method"), config.USUAL_HTTP_METHODS))},
    }
    chosen = {name: total for c in columns for name, total in sums.get(c, {}).items()}
    flows = packets.groupBy(*flow).agg(F.count(F.lit(1)).alias("packets"), *[x.alias(name) for name, x in chosen.items()])
    if all(c in columns for c in _INTERNAL):
        flows = flows.withColumn("internal", C.is_internal(opts.prefix, opts.loose_dst))
    return flows


def _aggregate_columns() -> dict:
    internal = F.col("internal")
    src, dst = F.col("src_address"), F.col("dst_address")
    src_port, dst_port = F.col("src_port"), F.col("dst_port")

    def total(column: str, *conditions: F.Column) -> F.Column:
        """Sum over the flows that meet all conditions, 0 if none does."""
        value = F.col(column)
        for condition in conditions:
            value = F.when(condition, value)
        return F.coalesce(F.sum(value), F.lit(0))

    return {
        "All_pairs_count": lambda: F.count_distinct(src, dst),
        "Internal_pairs_count": lambda: F.count_distinct(F.when(internal, src), F.when(internal, dst)),
        "All_src_add_count": lambda: F.count_distinct(src),
        "All_dst_add_count": lambda: F.count_distinct(dst),
        "All_src_ports_count": lambda: C.null_counted_distinct(src_port),
        "All_dst_ports_count": lambda: C.null_counted_distinct(dst_port),
        "All_packets_sum": lambda: F.sum("bytes"),
        "Internal_packets_sum": lambda: total("bytes", internal),
        "All_packets_count": lambda: total("packets"),
        "All_small_packet_count": lambda: total("small"),
        "Internal_packets_count": lambda: total("packets", internal),
        "ARP_count": lambda: total("packets", F.col("protocol") == "ARP"),
        "Internal_TCP_count": lambda: total("packets", internal, F.col("protocol") == "TCP"),
        "SSH_count": lambda: total("packets", F.col("protocol") == "SSH"),
        "HTTP_5xx_count": lambda: total("http_5xx"),
        "HTTP_4xx_count": lambda: total("http_4xx"),
        "Other_HTTP_count": lambda: total("other_http"),
        "_internal_src": lambda: F.count_distinct(F.when(internal, src)),
        "_internal_dst": lambda: F.count_distinct(F.when(internal, dst)),
        "_internal_src_ports": lambda: F.count_distinct(F.when(internal, src_port)),
        "_internal_dst_ports": lambda: F.count_distinct(F.when(internal, dst_port)),
        "_internal_with_src_port": lambda: total("packets", internal, src_port.isNotNull()),
        "_internal_with_dst_port": lambda: total("packets", internal, dst_port.isNotNull()),
    }


def window_counts(flows: DataFrame, aggregates: list[str] | None = None) -> DataFrame:
    """Counts, sums and distinct counts per non-empty window, in one aggregate over its flows.

    Columns starting with ``_`` are helpers for the per-key means.
    """
    builders = _aggregate_columns()
    names = list(AGGREGATE_INPUTS) if aggregates is None else aggregates
    return flows.groupBy(*WINDOW_KEY).agg(*[builders[a]().alias(a) for a in names])


def derived_features() -> dict:
    """Ratios and means as expressions over the counts; null when a divisor is 0."""
    return {name: F.try_divide(F.col(a), F.col(b)) for name, (a, b) in DERIVED.items()}


def window_numbers(packets: DataFrame, opts: FeatureOptions = config.DEFAULT_OPTIONS, features=FEATURES) -> DataFrame:
    """Numeric features of every non-empty window (no grid, no trimming)."""
    aggs = aggregates_for(features)
    counts = window_counts(window_flows(packets, opts, aggs), aggs)
    derived = derived_features()
    return counts.select(*WINDOW_KEY, *[derived[f].alias(f) if f in derived else F.col(f) for f in features])


def protocol_counts_by_window(flows: DataFrame) -> DataFrame:
    """Packets per window and protocol, over all and over internal packets."""
    return flows.groupBy(*WINDOW_KEY, "protocol").agg(
        F.sum("packets").alias("packets"), F.sum(F.when(F.col("internal"), F.col("packets")).otherwise(0)).alias("internal_packets")
    )


def top_protocol_lists(flows: DataFrame, top_k: int = config.TOP_K) -> DataFrame:
    """Up to ``top_k`` protocols per window, most packets first, ties by name.

    ``Top_5_internal_protocols`` is null for a window without internal
    packets. Windows come out only where a list exists.
    """
    counts = protocol_counts_by_window(flows)
    ranked = (
        counts.select(
            *WINDOW_KEY,
            "protocol",
            F.explode(
                F.array(
                    F.struct(F.lit(0).alias("kind"), F.col("packets").alias("n")),
                    F.struct(F.lit(1).alias("kind"), F.col("internal_packets").alias("n")),
                )
            ).alias("c"),
        )
        .select(*WINDOW_KEY, "protocol", "c.kind", "c.n")
        .filter(F.col("n") > 0)
        .repartition(*WINDOW_KEY)
    )
    order = Window.partitionBy(*WINDOW_KEY, "kind").orderBy(F.col("n").desc(), F.col("protocol"))
    top = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_k)

    def as_list(kind: int) -> F.Column:
        entries = F.collect_list(F.when(F.col("kind") == kind, F.struct("rank", "protocol")))
        return F.transform(F.array_sort(entries), lambda e: e.getField("protocol"))

    lists = top.groupBy(*WINDOW_KEY).agg(as_list(0).alias(TOP_LISTS[0]), as_list(1).alias(TOP_LISTS[1]))
    return lists.select(
        *WINDOW_KEY,
        *[F.when(F.size(F.col(c)) > 0, F.col(c)).alias(c) for c in TOP_LISTS],
    )


def window_features(
    packets: DataFrame,
    opts: FeatureOptions = config.DEFAULT_OPTIONS,
    with_lists: bool = True,
    features=FEATURES,
    rows: int | None = None,
) -> DataFrame:
    """One feature row per capture and window, edges trimmed, gaps filled.

    Rows are the windows strictly between each capture's first and last
    non-empty window; a capture with fewer than three non-empty windows has none. Counts and sums of an empty window are 0; its means,
    ratios and lists are null. ``rows`` is the number of packets, if known.
    """
    aggs = aggregates_for(features)
    flows = window_flows(packets, opts, None if with_lists else aggs, rows)
    counts = window_counts(flows, aggs)
    # Copies cannot add a window to a capture, so the grid reads the packets
    # before copies are dropped; only the first-packet option changes the set
    # of packets and needs the flows.
    edges = flows if opts.skip_first else W.with_window(packets, opts.window_seconds)
    grid = W.window_grid(edges.select(*WINDOW_KEY).distinct(), opts.window_seconds, interior=True, least_windows=3)
    joined = grid.join(counts, list(WINDOW_KEY), "left")
    if with_lists:
        joined = joined.join(top_protocol_lists(flows, opts.top_k), list(WINDOW_KEY), "left")
    else:
        joined = joined.select("*", *[F.lit(None).cast("array<string>").alias(c) for c in TOP_LISTS])
    filled = joined.select(
        *WINDOW_KEY,
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts.columns if c not in WINDOW_KEY],
        *TOP_LISTS,
    )
    derived = derived_features()
    out = [derived[f].alias(f) if f in derived else F.col(f).cast("long").alias(f) for f in features]
    return filled.select(*WINDOW_KEY, *out, *TOP_LISTS)


def select_window_columns(packets: DataFrame, columns: list[str], opts: FeatureOptions = config.DEFAULT_OPTIONS) -> DataFrame:
    """Chosen numeric features of every non-empty window, computing and reading only what they need."""
    return window_numbers(packets, opts, tuple(columns))


def pair_protocol_counts(packets: DataFrame, seconds: int = config.WINDOW_SECONDS) -> DataFrame:
    """Packets per window, directed pair and protocol."""
    windowed = W.with_window(P.distinct_packets(packets), seconds)
    pair = C.pair_key(F.col("src_address"), F.col("dst_address"))
    return windowed.groupBy(*WINDOW_KEY, pair.alias("pair"), "protocol").agg(F.count(F.lit(1)).alias("packets"))


def top_protocols(packets: DataFrame, opts: FeatureOptions = config.DEFAULT_OPTIONS) -> DataFrame:
    lists = top_protocol_lists(window_flows(packets, opts, ["Internal_packets_count"]), opts.top_k)
    return lists.select(*WINDOW_KEY, TOP_LISTS[0])


def top_internal_protocols(packets: DataFrame, opts: FeatureOptions = config.DEFAULT_OPTIONS) -> DataFrame:
    lists = top_protocol_lists(window_flows(packets, opts, ["Internal_packets_count"]), opts.top_k)
    return lists.filter(F.col(TOP_LISTS[1]).isNotNull()).select(*WINDOW_KEY, TOP_LISTS[1])


def internal_share(packets: DataFrame, opts: FeatureOptions = config.DEFAULT_OPTIONS) -> DataFrame:
    """Internal share of packets and bytes and destination ports per window."""
    cols = [
        "All_packets_count",
        "Internal_packets_count",
        "Packet_count_ratio",
        "All_packets_sum",
        "Internal_packets_sum",
        "Packet_sum_ratio",
        "All_dst_ports_count",
    ]
    return window_features(packets, opts, with_lists=False, features=tuple(cols)).select(*WINDOW_KEY, *cols)
