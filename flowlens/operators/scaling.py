"""Min-max scaling of encoded rows in long form.

Long rows are ``(keys..., feature, value)``. Bounds are one aggregate per
feature (partial aggregation first, so a feature holding every row is no
hot key), then joined back on ``feature``; the bounds table has one row per
encoded column and is broadcast after a count confirms it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators import encoding as E
from flowlens.operators.joins import broadcast_if_small
from flowlens.schema import LINE_KEY, WINDOW_KEY


def _zero_filled(v):
    return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v)


def min_max_bounds(long_rows: DataFrame) -> DataFrame:
    """``feature, lo, hi`` over all rows, missing values taken as 0."""
    x = _zero_filled(F.col("value").cast("double"))
    return long_rows.groupBy("feature").agg(F.min(x).alias("lo"), F.max(x).alias("hi"))


def scaled_value(x, lo, hi):
    """``(x - lo) / (hi - lo)``, and 0 for a constant column."""
    return F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def apply_bounds(long_rows: DataFrame, bounds: DataFrame) -> DataFrame:
    """Scale long rows by per-feature bounds; missing values count as 0."""
    joined = long_rows.join(broadcast_if_small(bounds), "feature")
    x = _zero_filled(F.col("value").cast("double"))
    keys = [c for c in long_rows.columns if c not in ("feature", "value")]
    return joined.select(*keys, "feature", scaled_value(x, F.col("lo"), F.col("hi")).alias("value"))


def min_max_scale(long_rows: DataFrame) -> DataFrame:
    """Scale every column to [0, 1] by its own minimum and maximum over these rows."""
    return apply_bounds(long_rows, min_max_bounds(long_rows))


def union_by_name(training_rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Training rows and new windows appended by column name, long form.

    ``training_rows`` are typed labelled rows; ``windows`` are window feature
    rows. The columns are the 33 features plus every one-hot column seen on
    either side; a side that lacks a one-hot column gets null for it.
    """
    t_slots = E.labelled_slots(training_rows, LINE_KEY)
    w_slots = E.window_slots(windows, WINDOW_KEY)
    usage = E.vocabulary_usage(w_slots, t_slots).select("slot", "value", "in_training", "in_windows")

    def side(slots, keys, seen_flag, numbers):
        pairs = E.slot_pairs(slots, keys)
        joined = E.join_vocabulary(pairs, usage)
        hot = joined.select(
            *keys,
            E.one_hot_name(F.col("slot"), F.col("vocab_value")).alias("feature"),
            F.when(F.col(seen_flag), (F.col("value") == F.col("vocab_value")).cast("double")).alias("value"),
        )
        return numbers.unionByName(hot)

    training = side(t_slots, LINE_KEY, "in_training", E.numeric_long(training_rows, LINE_KEY))
    new = side(w_slots, WINDOW_KEY, "in_windows", E.numeric_long(windows, WINDOW_KEY))
    null_window = [F.lit(None).cast("string").alias("capture_id"), F.lit(None).cast("timestamp_ntz").alias("window_start")]
    null_line = [F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("bigint").alias("line_no")]
    return training.select(F.lit(True).alias("is_training"), *LINE_KEY, *null_window, "feature", "value").unionByName(
        new.select(F.lit(False).alias("is_training"), *null_line, *WINDOW_KEY, "feature", "value")
    )


def scale_with_training(union: DataFrame) -> DataFrame:
    """Scale the new windows with bounds over training rows and windows together."""
    bounds = min_max_bounds(union)
    new = union.filter(~F.col("is_training")).select(*WINDOW_KEY, "feature", "value")
    return apply_bounds(new, bounds)
