"""Broker e-mails grouped into conversations as they arrive.

A message may come days late, close the gap between two conversations, or turn
out to have been sent earlier than its first copy said, so nothing is ever
final.  Time is therefore divided into stretches as long as the longest pause:
the messages of a brokerage within one stretch belong together in any case, and
the first and last time of each stretch tell where conversations begin and end.
A batch recounts the stretches that its messages fall in and joins the stretches
of the brokerages concerned anew, however many messages these have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voyage_ledger.functions import parse_local_time, strip
from voyage_ledger.sources.broker import read_broker_messages
from voyage_ledger.sources.keyed_table import KeyedTable
from voyage_ledger.sources.tables import RAW_SCHEMAS
from voyage_ledger.streaming.common import run_to_end

PAUSE_HOURS = 24


def sent_at() -> Column:
    """Seconds since 1970 of received_at, in any of the forms that feeds use."""
    local = parse_local_time("received_at")
    seconds = (F.unix_date(F.to_date(local)).cast("long") * 86400 + F.hour(local) * 3600 + F.minute(local) * 60
               + F.floor(F.second(local)))
    mail = F.regexp_extract(strip("received_at"), r"^[A-Za-z]{3}, (.+)$", 1)
    return F.coalesce(seconds, F.unix_seconds(F.try_to_timestamp(mail, F.lit("d MMM yyyy HH:mm:ss Z"))))


def sender_domain() -> Column:
    domain = F.lower(strip(F.substring_index("from_addr", "@", -1)))
    return F.when((F.instr("from_addr", "@") > 0) & (domain != ""), domain)


def _time(seconds: str) -> Column:
    return F.expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {seconds})")


def join_stretches(stretches: DataFrame, pause: int) -> DataFrame:
    """Conversations from (domain, stretch, first, last, messages)."""
    in_order = Window.partitionBy("domain").orderBy("stretch")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > pause, F.lit(True))
    return (stretches.withColumn("starts", starts.cast("int")).withColumn("nth", F.sum("starts").over(in_order))
            .groupBy("domain", "nth").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                          F.sum("messages").alias("messages"))
            .select("domain", _time("first").alias("started_at"), _time("last").alias("ended_at"), "messages"))


class Conversations:
    """The stored tables below `out_dir`: conversations, and messages left out
    with their reasons; and what is needed to keep them current.

    A message with several copies counts once, at the earliest time of a copy
    with a readable time and a domain; without such a copy it is left out."""

    def __init__(self, spark: SparkSession, out_dir: str, pause_hours: int = PAUSE_HOURS):
        root, self.pause = out_dir.rstrip("/"), pause_hours * 3600
        self.found = KeyedTable(spark, f"{root}/conversations",
                                "domain string, started_at timestamp_ntz, ended_at timestamp_ntz, messages long",
                                ["domain", "started_at"], together=["domain"])
        self.left_out = KeyedTable(spark, f"{root}/left_out", "message_id string, reason string", ["message_id"])
        self._messages = KeyedTable(spark, f"{root}/messages", "domain string, stretch long, message_id string, at long",
                                    ["domain", "stretch", "message_id"], buckets=64, together=["domain", "stretch"])
        self._stretches = KeyedTable(spark, f"{root}/stretches",
                                     "domain string, stretch long, first long, last long, messages long",
                                     ["domain", "stretch"], together=["domain"])

    def update(self, changed: DataFrame, batch: int) -> None:
        """Takes in messages with all of their copies so far (message_id, copies).
        A batch that comes again, even after a stop half-way, changes nothing."""
        changed = changed.persist()
        good = F.array_sort(F.filter("copies", lambda c: c["at"].isNotNull() & c["domain"].isNotNull()))
        reason = F.when(F.exists("copies", lambda c: c["at"].isNotNull()), "no domain").otherwise("no readable time")
        self.left_out.merge(changed.select("message_id", reason.alias("reason"), (F.size(good) > 0).alias("_counts")),
                            batch, F.col("_counts"))
        # The first copy counts; where the others lie, it may have been counted before.
        places = changed.select("message_id", F.posexplode(good).alias("nth", "copy")).groupBy(
            "copy.domain", F.floor(F.col("copy.at") / self.pause).alias("stretch"), "message_id").agg(
            F.min("nth").alias("nth"), F.min("copy.at").alias("at")).persist()
        self._messages.merge(places, batch, F.col("nth") > 0)

        touched = places.select("domain", "stretch").distinct()
        counted = self._messages.lookup(touched).groupBy("domain", "stretch").agg(
            F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("messages"))
        self._stretches.merge(touched.join(counted, ["domain", "stretch"], "left"), batch, F.col("messages").isNull())

        domains = touched.select("domain").distinct()
        now = join_stretches(self._stretches.lookup(domains), self.pause)
        key = ["domain", "started_at"]
        ended = self.found.lookup(domains).join(now, key, "left_anti")
        self.found.merge(now.withColumn("_ended", F.lit(False)).unionByName(ended.withColumn("_ended", F.lit(True))),
                         batch, F.col("_ended"))
        places.unpersist()
        changed.unpersist()


def start_broker_conversations(spark: SparkSession, feed_path: str, out_dir: str, glob: str = "*.parquet",
                               pause_hours: int = PAUSE_HOURS, available_now: bool = True, max_files_per_trigger: int = 1000):
    """Starts the stream over the feed files in `feed_path` that match `glob`.
    Messages of a brokerage stay in one conversation as long as each comes at most
    `pause_hours` after the one before.  Progress is kept in `out_dir/_checkpoint`."""
    lines = (spark.readStream.schema(RAW_SCHEMAS["broker_feed"]).option("maxFilesPerTrigger", max_files_per_trigger)
             .option("pathGlobFilter", glob).parquet(feed_path))
    copies = read_broker_messages(lines).select("message_id", F.struct(sent_at().alias("at"), sender_domain().alias("domain")).alias("copy"))
    writer = (copies.groupBy("message_id").agg(F.collect_set("copy").alias("copies")).writeStream.outputMode("update")
              .foreachBatch(Conversations(spark, out_dir, pause_hours).update)
              .option("checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def broker_conversations(spark: SparkSession, feed_path: str, out_dir: str, glob: str = "*.parquet",
                         pause_hours: int = PAUSE_HOURS, max_files_per_trigger: int = 1000) -> DataFrame:
    """Runs the stream over what is available and returns the conversations."""
    run_to_end(start_broker_conversations(spark, feed_path, out_dir, glob, pause_hours,
                                          max_files_per_trigger=max_files_per_trigger))
    return Conversations(spark, out_dir, pause_hours).found.read()
