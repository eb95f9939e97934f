"""Broadcast a join side only when its planned size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BYTES = 64 * 1024 * 1024


def planned_size_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (an upper bound for scans of files)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """Hint a broadcast when the estimate is under ``max_bytes``.

    Otherwise the side is left to a shuffle join; AQE may still convert it
    at run time from measured sizes.
    """
    return F.broadcast(df) if planned_size_bytes(df) <= max_bytes else df
