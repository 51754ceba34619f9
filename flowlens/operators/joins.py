"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are broadcast.
DIMENSION_BROADCAST_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, limit: int = DIMENSION_BROADCAST_LIMIT) -> DataFrame:
    """``broadcast(df)`` when a count shows at most ``limit`` rows, else ``df``.

    Beyond the limit the planner falls back to a shuffle join.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df
