"""Running USD port fees and canal cost per voyage and call type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyage_ledger.operators.cleaning import unknown_currency_lines, usd_port_lines
from voyage_ledger.operators.staging import stage_port_costs
from voyage_ledger.sources.keyed_table import KeyedTable
from voyage_ledger.sources.tables import RAW_SCHEMAS
from voyage_ledger.streaming.common import run_to_end, write_batch

TOTALS_SCHEMA = "voyage_id string, port_type string, fees_usd double, canal_usd double"


def _totals(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir.rstrip('/')}/totals", TOTALS_SCHEMA, ["voyage_id", "port_type"])


def start_port_costs_stream(spark: SparkSession, lines_path: str, out_dir: str, available_now: bool = True,
                            glob: str = "*.parquet"):
    """Two checkpointed queries over the port-cost lines at `lines_path`:
    a streaming aggregation whose updated totals are merged by voyage and call
    type into the table `out_dir/totals`, and the lines in an unknown currency
    appended to `out_dir/unknown_currency`."""
    root = out_dir.rstrip("/")
    staged = stage_port_costs(spark.readStream.schema(RAW_SCHEMAS["port_costs"]).option("pathGlobFilter", glob).parquet(lines_path))
    totals = usd_port_lines(staged).groupBy("voyage_id", "port_type").agg(
        F.sum("fees_usd").alias("fees_usd"), F.sum("canal_usd").alias("canal_usd"))

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")

    q1 = trig(totals.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: _totals(spark, root).merge(df, bid))
              .option("checkpointLocation", f"{root}/_checkpoint/totals")).start()
    q2 = trig(unknown_currency_lines(staged).writeStream
              .foreachBatch(lambda df, bid: write_batch(df, f"{root}/unknown_currency", bid))
              .option("checkpointLocation", f"{root}/_checkpoint/unknown_currency")).start()
    return q1, q2


def port_costs_stream(spark: SparkSession, lines_path: str, out_dir: str, glob: str = "*.parquet") -> DataFrame:
    """Run the stream over what is available; return the current totals."""
    for q in start_port_costs_stream(spark, lines_path, out_dir, glob=glob):
        run_to_end(q)
    return _totals(spark, out_dir).read()
