"""What the raw exports look like, before anything is cleaned."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyage_ledger.functions import is_missing, parse_date, parse_number, strip


def profile_inputs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and text column: how many values are NULL, missing or
    padded, how many read as numbers or dates, and how many differ.

    Each table is read once.  Its values are counted by their trimmed text, so
    that only different values are parsed and a common one costs no more than a
    rare one.  Repeated rows count; an empty table has zeros."""
    names, parts = [], []
    for table, rows in tables.items():
        columns = [name for name, kind in rows.dtypes if kind == "string"]
        names += [(table, c) for c in columns]
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in columns])
        parts.append(rows.select(F.lit(table).alias("table_name"), F.inline(cells)))
    key = ["table_name", "column_name"]
    values = reduce(DataFrame.unionByName, parts).groupBy(*key, strip("raw").alias("value")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("raw") != strip("raw")).alias("padded"))
    given = ~is_missing("value")

    def total(which, amount="n"):
        return F.coalesce(F.sum(F.when(which, F.col(amount))), F.lit(0))

    counts = values.groupBy(*key).agg(
        F.sum("n").alias("rows"),
        total(F.col("value").isNull()).alias("nulls"),
        total(F.col("value").isNotNull() & ~given).alias("missing"),
        total(given, "padded").alias("padded"),
        total(given & parse_number("value").isNotNull()).alias("numbers"),
        total(given & parse_date("value").isNotNull()).alias("dates"),
        F.count_if(given).alias("distinct_values"))
    spark = values.sparkSession
    return spark.createDataFrame(names, "table_name string, column_name string").join(counts, key, "left").fillna(0)
