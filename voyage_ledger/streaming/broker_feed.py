"""Continuous ingestion of the broker e-mail feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voyage_ledger.sources.broker import quarantined_broker_lines, read_broker_messages
from voyage_ledger.sources.tables import RAW_SCHEMAS
from voyage_ledger.streaming.common import read_appended, run_to_end, write_batch

MESSAGE_SCHEMA = ("feed_file string, line_no long, message_id string, received_at string, from_addr string, "
                  "subject string, body string")


def start_broker_feed_stream(spark: SparkSession, feed_path: str, out_dir: str, available_now: bool = True,
                             max_files_per_trigger: int = 1, glob: str = "*.parquet"):
    """Stream feed lines from `feed_path` (a folder of Parquet files of
    feed_file, line_no, line, those matching `glob`) into staged messages under `out_dir/messages` and
    malformed lines under `out_dir/quarantine`; progress is checkpointed in
    `out_dir/_checkpoint`."""
    root = out_dir.rstrip("/")
    lines = (spark.readStream.schema(RAW_SCHEMAS["broker_feed"])
             .option("maxFilesPerTrigger", max_files_per_trigger).option("pathGlobFilter", glob).parquet(feed_path))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(read_broker_messages(batch), f"{root}/messages", batch_id)
        write_batch(quarantined_broker_lines(batch), f"{root}/quarantine", batch_id)

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def broker_feed_stream(spark: SparkSession, feed_path: str, out_dir: str, glob: str = "*.parquet") -> DataFrame:
    """Run the feed stream over what is available and return every staged
    message written so far."""
    run_to_end(start_broker_feed_stream(spark, feed_path, out_dir, glob=glob))
    return read_appended(spark, f"{out_dir.rstrip('/')}/messages", MESSAGE_SCHEMA).select(
        "feed_file", "line_no", "message_id", "received_at", "from_addr", "subject", "body")
