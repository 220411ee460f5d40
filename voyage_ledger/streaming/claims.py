"""The latest demurrage claim per voyage, kept current as tracker rows
stream in.

A claim row can only be read once its sheet's header row is known, and the
header may have arrived in an earlier micro-batch, so each batch merges the
header rows it sees into a small header table (one row per workbook) kept
beside the output.  Claims are then merged by voyage reference into a stored
table, the row that comes last by (workbook, row_no) winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyage_ledger import config
from voyage_ledger.operators.staging import stage_demurrage_claims
from voyage_ledger.session import files_below
from voyage_ledger.sources.keyed_table import KeyedTable
from voyage_ledger.sources.sheets import normalized_cells
from voyage_ledger.sources.tables import RAW_SCHEMAS
from voyage_ledger.streaming.common import run_to_end, write_batch

CLAIM_SCHEMA = "voy_ref string, claimed_usd double, agreed_usd double, status string, workbook string, row_no long"
_HEADER_SCHEMA = "workbook string, sheet string, row_no long, cells array<string>"


def _header_rows(rows: DataFrame) -> DataFrame:
    """Rows of the claims sheet carrying every header marker."""
    norm = normalized_cells(F.col("cells"))
    cond = F.lit(True)
    for m in config.CLAIMS_MARKERS:
        cond = cond & F.array_contains(norm, m)
    return rows.filter(cond)


def _claims(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir.rstrip('/')}/claims", CLAIM_SCHEMA, ["voy_ref"])


def start_claims_stream(spark: SparkSession, tracker_path: str, out_dir: str, available_now: bool = True,
                        max_files_per_trigger: int = 1, glob: str = "*.parquet"):
    root = out_dir.rstrip("/")
    rows = (spark.readStream.schema(RAW_SCHEMAS["tracker_rows"])
            .option("maxFilesPerTrigger", max_files_per_trigger).option("pathGlobFilter", glob).parquet(tracker_path))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.filter(F.col("sheet") == config.CLAIMS_SHEET).select("workbook", "sheet", "row_no", "cells")
        earlier = spark.createDataFrame([], _HEADER_SCHEMA)
        if files_below(spark, f"{root}/headers"):
            earlier = spark.read.parquet(f"{root}/headers").filter(F.col("batch_id") < batch_id).drop("batch_id")
        write_batch(_header_rows(batch), f"{root}/headers", batch_id)
        # Header rows of earlier batches make this batch's rows readable.
        claims = stage_demurrage_claims(batch.unionByName(earlier))
        staged = claims.join(batch.select("workbook", "row_no"), ["workbook", "row_no"], "left_semi")
        found = staged.filter(F.col("voy_ref").isNotNull()).select(*_claims(spark, root).schema.names)
        stored = _claims(spark, root).read().join(found.select("voy_ref").distinct(), "voy_ref", "left_semi")
        last = found.unionByName(stored).groupBy("voy_ref").agg(
            F.max_by(F.struct("claimed_usd", "agreed_usd", "status", "workbook", "row_no"),
                     F.struct("workbook", "row_no")).alias("c"))
        _claims(spark, root).merge(last.select("voy_ref", "c.*"), batch_id)

    writer = rows.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def claims_stream_latest(spark: SparkSession, tracker_path: str, out_dir: str, glob: str = "*.parquet") -> DataFrame:
    """Run the claims stream over what is available; return the current
    latest claim per voyage reference."""
    run_to_end(start_claims_stream(spark, tracker_path, out_dir, glob=glob))
    return _claims(spark, out_dir).read().select("voy_ref", "claimed_usd", "agreed_usd", "status")
