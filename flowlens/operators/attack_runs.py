"""Staged attacks beside the windows that they cover: labelled training rows, and what a detector made of them.

A run covers its capture from `started` up to, but not including, `ended`; one without
an end goes on, and one that doesn't end after it starts covers nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens import config
from flowlens.functions import columns as C
from flowlens.operators.joins import broadcast_if_small
from flowlens.operators.windows import capture_bounds
from flowlens.schema import FEATURES, TOP_LISTS, WINDOW_KEY

#: Windows that share a join key, so that a long capture is spread over many keys.
WINDOWS_PER_KEY = 120


def covered_windows(windows: DataFrame, runs: DataFrame, seconds: int = config.WINDOW_SECONDS) -> DataFrame:
    """Each window with each run that covers a part of it: the run's columns, window_start and `whole`.

    An interval join: runs are cut to the span of their capture's windows and get one
    row per stretch of time that they touch; windows meet them by capture and stretch.
    """
    step, stretch = C.interval_seconds(seconds), seconds * WINDOWS_PER_KEY
    spans = capture_bounds(windows).drop("n_rows")
    runs = runs.join(broadcast_if_small(spans), "capture_id")
    first = F.greatest("started", "first_window")
    last = F.least(F.coalesce("ended", F.col("last_window") + step), F.col("last_window") + step)
    runs = runs.filter((F.col("ended").isNull() | (F.col("ended") > F.col("started"))) & (first < last))
    runs = runs.withColumn("from", C.window_start(first - step, stretch)).withColumn("to", C.window_start(last, stretch))
    runs = runs.withColumn("stretch", F.explode(F.sequence("from", "to", C.interval_seconds(stretch))))
    runs = runs.drop("first_window", "last_window", "from", "to")
    keyed = windows.select(*WINDOW_KEY, C.window_start(F.col("window_start"), stretch).alias("stretch"))
    both = keyed.join(broadcast_if_small(runs), ["capture_id", "stretch"])
    end = F.col("window_start") + step
    open_end = F.col("ended").isNull()
    both = both.filter((F.col("started") < end) & (open_end | (F.col("ended") > F.col("window_start"))))
    whole = (F.col("started") <= F.col("window_start")) & (open_end | (F.col("ended") >= end))
    return both.withColumn("whole", whole).drop("stretch")


def label_windows(windows: DataFrame, runs: DataFrame, seconds: int = config.WINDOW_SECONDS) -> DataFrame:
    """Feature rows with their class: the one attack that fills the window, or normal traffic.

    Windows that several attacks touch, or that one fills only in part, are left out.
    """
    labels = runs.withColumn("label", C.strip_space(F.col("label")))
    touched = covered_windows(windows, labels, seconds).groupBy(*WINDOW_KEY)
    touched = touched.agg(F.min("label").alias("label"), ((F.min("label") == F.max("label")) & F.max("whole")).alias("clear"))
    marked = windows.join(touched, list(WINDOW_KEY), "left").filter("clear is null or clear")
    return marked.withColumn("class", F.coalesce("label", F.lit(config.NORMAL_CLASS))).drop("label", "clear")


def _list_text(items: Column) -> Column:
    return F.concat(F.lit("['"), F.array_join(items, "', '"), F.lit("']"))


def write_labelled_csv(rows: DataFrame, path: str) -> None:
    """Write labelled feature rows as CSV files in the form that the feature line reader takes."""
    lists = [F.when(F.size(c) > 0, _list_text(F.col(c))).alias(c) for c in TOP_LISTS]
    time = F.date_format("window_start", "yyyy-MM-dd HH:mm:ss").alias("Date")
    numbers = [F.col(f).cast("string").alias(f) for f in FEATURES]
    lines = rows.select(F.monotonically_increasing_id().alias("row_index"), time, *numbers, *lists, "class")
    lines.write.option("header", True).option("ignoreTrailingWhiteSpace", False).csv(path)


def report_runs(runs: DataFrame, scored: DataFrame, seconds: int = config.WINDOW_SECONDS) -> DataFrame:
    """For each run, the scored windows that it covers in part, how many were flagged or named, and how soon."""
    runs = runs.withColumn("label", C.strip_space(F.col("label")))
    windows = scored.select(*WINDOW_KEY, (F.col("verdict") == "attack").alias("flagged"), "predicted_class_1")
    met = covered_windows(scored, runs, seconds).join(windows, list(WINDOW_KEY))
    found = met.groupBy("run_id").agg(
        F.count("*").alias("windows"),
        F.count_if("flagged").alias("flagged_windows"),
        F.count_if(F.col("predicted_class_1") == F.col("label")).alias("named_windows"),
        F.min(F.when(F.col("flagged"), F.col("window_start"))).alias("first_flagged"),
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("windows", "flagged_windows", "named_windows")]
    delay = C.seconds_between(F.col("started"), F.col("first_flagged") + C.interval_seconds(seconds))
    return runs.join(found, "run_id", "left").select("run_id", "capture_id", "label", *counts, "first_flagged", delay.alias("delay_seconds"))
