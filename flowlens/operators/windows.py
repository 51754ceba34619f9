"""Tumbling windows per capture, the dense window series and edge trimming.

Windows are left-closed and aligned to the epoch. The dense series is built
from each capture's first and last non-empty window with ``sequence``; only
those two values per capture travel, so the grid costs one small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens import config
from flowlens.functions import columns as C
from flowlens.operators.packets import distinct_packets
from flowlens.schema import WINDOW_KEY


def with_window(packets: DataFrame, seconds: int = config.WINDOW_SECONDS) -> DataFrame:
    return packets.withColumn("window_start", C.window_start(F.col("ts"), seconds))


def tumbling_window_counts(packets: DataFrame, seconds: int = config.WINDOW_SECONDS) -> DataFrame:
    """Packets per capture and non-empty window, with the window's end."""
    step = C.interval_seconds(seconds)
    counted = with_window(distinct_packets(packets), seconds).groupBy(*WINDOW_KEY).agg(F.count(F.lit(1)).alias("packets"))
    return counted.select(
        "capture_id", "window_start", (F.col("window_start") + step).alias("window_end"), "packets"
    )


def capture_bounds(windows: DataFrame) -> DataFrame:
    """First and last non-empty window of each capture, and the number of its rows."""
    return windows.groupBy("capture_id").agg(
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def window_grid(
    windows: DataFrame, seconds: int = config.WINDOW_SECONDS, interior: bool = False, least_windows: int = 1
) -> DataFrame:
    """Every window of each capture between its first and last non-empty one.

    ``windows`` holds ``capture_id`` and ``window_start`` of packets or of
    non-empty windows; copies do not matter, so raw packets can feed it
    directly and the bounds come from a partial aggregate of the scan. With
    ``interior`` the first and last window are left out, which trims the
    possibly partial edges by time; a capture spanning two windows or fewer
    then has none. Captures with fewer than ``least_windows`` rows are left
    out, which takes one row per non-empty window.

    The series is laid out in stretches of whole windows first, of about a day, and
    spread over tasks before each stretch gets its windows, so that a packet with a
    time far off doesn't put millions of windows into one row.
    """
    step = C.interval_seconds(seconds)
    bounds = capture_bounds(windows).filter(F.col("n_rows") >= least_windows)
    start, stop = F.col("first_window"), F.col("last_window")
    if interior:
        start, stop = start + step, stop - step
    stretch = C.interval_seconds(max(1, 86_400 // seconds) * seconds)
    parts = bounds.select("capture_id", start.alias("start"), stop.alias("stop")).filter("start <= stop")
    parts = parts.select("capture_id", "stop", F.explode(F.sequence("start", "stop", stretch)).alias("start"))
    parts = parts.repartition("capture_id", "start").withColumn("part_stop", F.least("stop", F.col("start") + stretch - step))
    return parts.select("capture_id", F.explode(F.sequence("start", "part_stop", step)).alias("window_start"))


def gap_filled_counts(packets: DataFrame, seconds: int = config.WINDOW_SECONDS, interior: bool = False) -> DataFrame:
    """Packet counts over the dense window series; empty windows give 0."""
    counts = tumbling_window_counts(packets, seconds).select(*WINDOW_KEY, "packets")
    grid = window_grid(with_window(packets, seconds), seconds, interior)
    return grid.join(counts, list(WINDOW_KEY), "left").select(
        *WINDOW_KEY, F.coalesce(F.col("packets"), F.lit(0)).cast("long").alias("packets")
    )


def trim_edge_windows(windows: DataFrame, seconds: int = config.WINDOW_SECONDS) -> DataFrame:
    """Keep each capture's windows strictly between its first and last window."""
    bounds = capture_bounds(windows)
    return (
        windows.join(bounds, "capture_id")
        .filter((F.col("window_start") > F.col("first_window")) & (F.col("window_start") < F.col("last_window")))
        .drop("first_window", "last_window", "n_rows")
    )


def merge_window_tables(*tables: DataFrame) -> DataFrame:
    """Full outer join of per-window tables on ``(capture_id, window_start)``.

    Each table holds one row per window it covers; the result has one row
    per window of any table, with nulls where a table lacks the window.
    """
    merged = tables[0]
    for t in tables[1:]:
        merged = merged.join(t, list(WINDOW_KEY), "full_outer")
    return merged
