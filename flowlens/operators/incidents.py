"""Incidents: unbroken series of attack windows, instead of an alert for each window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens import config
from flowlens.functions import columns as C
from flowlens.operators.joins import broadcast_if_small
from flowlens.operators.packets import distinct_packets
from flowlens.operators.windows import with_window
from flowlens.schema import WINDOW_KEY


def attack_series(scored: DataFrame, seconds: int = config.WINDOW_SECONDS) -> DataFrame:
    """Windows with verdict attack, each with the start of its series (incident_start)."""
    step = C.interval_seconds(seconds)
    attacks = scored.filter("verdict = 'attack'").select(*WINDOW_KEY, "binary_score", "predicted_class_1")
    by_time = Window.partitionBy("capture_id").orderBy("window_start")
    previous = F.lag("window_start").over(by_time)
    begins = F.when(previous.isNull() | (previous + step < F.col("window_start")), F.col("window_start"))
    return attacks.withColumn("begins", begins).withColumn("incident_start", F.last("begins", ignorenulls=True).over(by_time)).drop("begins")


def threat_incidents(scored: DataFrame, packets: DataFrame, seconds: int = config.WINDOW_SECONDS) -> DataFrame:
    """One row per incident: duration, peak score, leading class, packets and busiest source.

    Ties go to the class that comes first in model order and to the address first by
    code point. An incident is made of whole windows, so its packets are found by their
    window; only packets of attack windows are compared and counted.
    """
    key = ["capture_id", "incident_start"]
    series = attack_series(scored, seconds)
    rank = F.array_position(F.lit(list(config.CLASS_LABELS)), F.col("predicted_class_1"))
    classes = series.groupBy(*key, "predicted_class_1").agg(
        F.count("*").alias("n"), F.max("window_start").alias("last"), F.max("binary_score").alias("peak_score")
    )
    incidents = classes.groupBy(*key).agg(
        (F.max("last") + C.interval_seconds(seconds)).alias("incident_end"),
        F.sum("n").alias("windows"),
        F.max("peak_score").alias("peak_score"),
        F.max_by("predicted_class_1", F.struct("n", -rank)).alias("threat_class"),
    )
    windows = broadcast_if_small(series.select(*WINDOW_KEY, "incident_start"))
    packets = with_window(packets.select("capture_id", "frame_no", "ts", "src_address"), seconds).join(windows, list(WINDOW_KEY))
    sources = distinct_packets(packets).groupBy(*key, "src_address").agg(F.count("*").alias("n"))
    busiest = F.min(F.struct((-F.col("n")).alias("less"), "src_address"))
    traffic = sources.groupBy(*key).agg(F.sum("n").alias("packets"), busiest.alias("top"))
    found = incidents.join(traffic, key, "left")
    return found.select(
        *key,
        "incident_end",
        "windows",
        "peak_score",
        "threat_class",
        F.coalesce("packets", F.lit(0)).alias("packets"),
        F.col("top.src_address").alias("top_source"),
        F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_source_packets"),
    )
