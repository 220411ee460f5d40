"""Landing of source exports: CSV files, tracker workbooks and the broker's
JSON lines become the Parquet tables that every job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyage_ledger.sources.exports import read_export_csv
from voyage_ledger.sources.tables import RAW_SCHEMAS
from voyage_ledger.sources.workbook import read_workbook_cells


def read_feed_lines(spark: SparkSession, path: str, glob: str = "*.jsonl") -> DataFrame:
    """(feed_file, line_no, line) of the text files under `path`.

    Large files are read in several splits; a line's number is its place in
    its split, shifted by the number of lines in the splits before."""
    lines = spark.read.option("pathGlobFilter", glob).text(path).select(
        F.col("_metadata.file_name").alias("feed_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    splits = lines.groupBy("feed_file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = splits.alias("a").join(splits.alias("b"), (F.col("a.feed_file") == F.col("b.feed_file"))
                                    & (F.col("b._block") < F.col("a._block")), "left")
    shifts = before.groupBy("a.feed_file", "a._block", "a._first").agg(F.coalesce(F.sum("b._n"), F.lit(0)).alias("_before"))
    return lines.join(shifts, ["feed_file", "_block"]).select(
        "feed_file", (F.col("_id") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "line")


def land_exports(spark: SparkSession, exports_dir: str, landing_dir: str) -> str:
    """Writes the exports in `exports_dir` as the tables of a new landing
    folder and returns that folder.

    It expects `<table>.csv` for each table of the ERP, the tracker workbooks
    as `*.xlsx` and the broker feed as `*.jsonl`.
    """
    root, out = exports_dir.rstrip("/"), landing_dir.rstrip("/")
    for name, schema in RAW_SCHEMAS.items():
        if name == "tracker_rows":
            table = read_workbook_cells(spark, root)
        elif name == "broker_feed":
            table = read_feed_lines(spark, root)
        else:
            table = read_export_csv(spark, f"{root}/{name}.csv", schema)
        table.write.parquet(f"{out}/{name}.parquet")
    return out
