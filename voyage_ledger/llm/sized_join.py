"""Joins that broadcast a side only after counting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sides of at most this many rows of a few numbers are sent to every task.
BROADCAST_ROWS = 500_000


def small_or_shuffled(side: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """`side` with a broadcast hint if it has at most `rows` rows, else as it
    is, for a shuffled join.  It is counted, so it should be checkpointed."""
    return F.broadcast(side) if side.limit(rows + 1).count() <= rows else side


def keep_matching(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of `df` whose `on` is among `keys`; wide rows are not moved unless
    the keys are too many to be sent to every task."""
    return df.join(small_or_shuffled(keys.select(on)), on, "left_semi")
