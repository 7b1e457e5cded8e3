"""Size-checked broadcast for dimension tables.

A side is broadcast only after a bounded count proves it has at most
``max_rows`` rows; beyond that the join is left to a shuffle join, where
adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table shipped to every task.
MAX_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it is provably small, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
