"""Text exports: header CSV files as raw tables, and the cleaned layer
written back as CSV and JSON lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Stands for NULL in written exports, so that empty text stays empty text.
NULL_TEXT = "\\N"


def read_export_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """A header CSV export read as text with a declared schema.

    Doubled quotes are an escaped quote and quoted fields may hold line
    breaks (`multi_line`, which keeps each file in one split; turn it off for
    large exports known to have none).  A `row_no` column in the schema that
    the file lacks is filled with the 1-based position of the row in its
    file, taken from the scan before any shuffle.
    """
    # Without a schema and without inference every column arrives as text;
    # columns are then taken by header name, so their order in the file does
    # not matter and a declared column the export lacks is NULL.
    raw = (
        spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
        .option("mode", "PERMISSIVE").option("nullValue", NULL_TEXT).csv(path)
    )
    present = set(raw.columns)
    df = raw.select(*[F.col(f"`{f.name}`") if f.name in present else F.lit(None).cast("string").alias(f.name)
                      for f in schema.fields if f.name != "row_no" or "row_no" in present])
    if "row_no" in schema.fieldNames() and "row_no" not in present:
        from voyage_ledger.operators.sequence import dense_number

        df = df.withColumn("_pos", F.monotonically_increasing_id())
        df = dense_number(df, "_pos", "row_no").drop("_pos")
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols)


def write_export_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Write a cleaned text export as header CSV, replacing an earlier one.
    Spaces around a value stay, and NULL is written as NULL_TEXT."""
    out = df.select(*columns) if columns else df
    out.write.mode("overwrite").option("header", True).option("escape", '"').option("nullValue", NULL_TEXT).option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def write_export_json(df: DataFrame, path: str) -> None:
    """Write an export as JSON lines, replacing an earlier one."""
    df.write.mode("overwrite").json(path)
