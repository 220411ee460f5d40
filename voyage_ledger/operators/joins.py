"""Joins that broadcast a side only after counting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Dimensions of at most this many rows are sent to every task.
BROADCAST_ROWS = 200_000


def broadcast_if_small(side: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """`side` with a broadcast hint if it has at most `rows` rows, so that the
    table joined to it stays where it is; else as it is.  It is counted, so it
    should be a stored table."""
    return F.broadcast(side) if side.limit(rows + 1).count() <= rows else side
