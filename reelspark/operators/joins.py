"""Join helpers that broadcast only what is proven small.

A side is broadcast only after counting it against a row bound. Above the
bound the join is left to the shuffle planner, where adaptive execution
splits the partitions of hot keys (a featured movie can carry a large share
of all ratings) instead of sending them to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is ever broadcast. A few million narrow rows
# fit comfortably in executor memory.
BROADCAST_ROW_LIMIT = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (checked by counting)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when its size is proven small, else ``df``."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a result that is bounded by design, failing loudly otherwise."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to collect it")
    return rows
