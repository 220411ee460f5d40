"""Ordering operators that stay distributed.

Dense numbering of a fact-sized table and "previous row in a sequence" are
usually written with a window over the whole table or over one key; both
send a whole table, or a whole hot key, through a single task.  The helpers
here range-partition on the ordering instead, so every task holds a bounded
slice, and stitch slices together with small per-slice summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voyage_ledger.session import ensure_checkpoint_dir


def _range_id(col: Column, bounds: Sequence[float]) -> Column:
    """Index of the range `col` falls in, given ascending upper bounds."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    return F.size(F.filter(arr, lambda b: b < col.cast("double")))


def dense_number(df: DataFrame, order_col: str, name: str, ranges: int | None = None) -> DataFrame:
    """Add `name`, the 1-based position of each row by a unique numeric
    `order_col`, without a global single-partition window.

    Rows are split into ranges of the ordering at approximate quantiles
    (one pass, small result); each range is numbered by a window over that
    range only and shifted by the row count of the ranges before it, taken
    from a per-range count table of `ranges` rows.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    n = max(1, n)
    probs = [i / n for i in range(1, n)]
    bounds = sorted(set(df.approxQuantile(order_col, probs, 0.001))) if probs else []
    ranged = df.withColumn("_range", _range_id(F.col(order_col), bounds))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_range").orderBy(order_col))
    return (
        ranged.join(offsets, "_range")
        .withColumn(name, (F.col("_offset") + local).cast("long"))
        .drop("_range", "_offset")
    )


def number_in_order(df: DataFrame, order_cols: Sequence[Column | str], name: str) -> DataFrame:
    """Number the rows of a small, bounded table (a dimension's distinct
    keys) from 1 in the given order."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)).cast("int"))


def previous_in_sequence(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                         carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """For each row, columns `carry` of the row just before it in the same
    group, ordered by `order_cols` (which together with the group must be
    unique); NULL for the first row of a group.

    Equivalent to `lag` over a window partitioned by the group, but a hot
    group is spread over many tasks: rows are range-partitioned by
    (group, order), numbered consecutively within each range, and linked to
    their predecessor by an equi-join on that number.  The first row of each
    range is linked to the last row of the preceding non-empty range.
    """
    keys = list(group_cols) + list(order_cols)
    spark = df.sparkSession
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    seq = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    # The numbering depends on how rows landed in ranges; pin it down so both
    # sides of the self-join below see the same numbers.
    ensure_checkpoint_dir(spark)
    seq = seq.checkpoint(eager=True)
    part = F.shiftright(F.col("_seq"), 33)
    ends = seq.groupBy(part.alias("_part")).agg(F.min("_seq").alias("_first"), F.max("_seq").alias("_last"))
    prev_end = ends.select(
        "_first",
        F.lag("_last").over(Window.orderBy("_part")).alias("_prev_last"),
    )
    with_prev = (
        seq.join(prev_end, seq["_seq"] == prev_end["_first"], "left")
        .withColumn("_prev_seq", F.coalesce(F.col("_prev_last"), F.col("_seq") - 1))
        .drop("_first", "_prev_last")
    )
    prev = seq.select(
        F.col("_seq").alias("_prev_seq"),
        *[F.col(c).alias(f"_pg_{c}") for c in group_cols],
        *[F.col(c).alias(prefix + c) for c in carry],
    )
    joined = with_prev.join(prev, "_prev_seq", "left")
    same_group = F.lit(True)
    for c in group_cols:
        same_group = same_group & F.col(c).eqNullSafe(F.col(f"_pg_{c}"))
    out = joined.select(
        *df.columns,
        *[F.when(same_group, F.col(prefix + c)).alias(prefix + c) for c in carry],
    )
    return out
