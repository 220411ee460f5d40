"""How crowded ports are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voyage_ledger import config
from voyage_ledger.functions.text import strip


def port_stays(staged_laytime: DataFrame, staged_voyages: DataFrame) -> DataFrame:
    """(port, imo_number, arrived, left) from the laytime statements: from the
    notice of readiness until the laytime is used.

    The port is the load port if notice was given on the load date, else the
    discharge port.  Statements that lack a voyage, a port or a time, and stays
    that don't end after they begin, are left out."""
    left = F.col("commencement") + F.make_dt_interval(secs=F.round(F.col("used_hours") * 3600))
    # As a generated row, so that each use of a time doesn't parse its text again.
    times = F.inline(F.array(F.struct(F.col("nor_tendered").alias("arrived"), left.alias("left"))))
    stays = staged_laytime.select("voyage_id", times).join(staged_voyages.select(
        "voyage_id", "imo_number", "actual_load_date", "load_port", "discharge_port"), "voyage_id")
    at_load = F.to_date("arrived") == F.col("actual_load_date")
    return stays.select(strip(F.when(at_load, F.col("load_port")).otherwise(F.col("discharge_port"))).alias("port"),
                        "imo_number", "arrived", "left").filter(
        (F.col("left") > F.col("arrived")) & ~F.col("port").isin("", config.STS))


def port_congestion(stays: DataFrame) -> DataFrame:
    """(port, day, vessels, peak_vessels) for every day on which a vessel is in
    port: how many were there that day, and the most at the same moment.

    Stays are cut at midnight, so a busy port is spread over its days.  Stays of
    one vessel that overlap or touch are joined first; a vessel that leaves when
    another arrives doesn't meet it."""
    last = F.to_date(F.col("left") - F.expr("interval 1 microsecond"))
    daily = stays.select("port", "imo_number", "arrived", "left", F.explode(
        F.sequence(F.to_date("arrived"), last)).alias("day"))
    midnight, next_midnight = F.col("day").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz")
    daily = daily.select("port", "day", "imo_number", F.greatest("arrived", midnight).alias("arrived"),
                         F.least("left", next_midnight).alias("left"))

    own = Window.partitionBy("port", "day", "imo_number").orderBy("arrived", "left")
    before = F.max("left").over(own.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(before >= F.col("arrived"), 0).otherwise(1)
    joined = daily.withColumn("new", new).withColumn("stay", F.sum("new").over(own)).groupBy(
        "port", "day", "imo_number", "stay").agg(F.min("arrived").alias("arrived"), F.max("left").alias("left"))

    moves = joined.select("port", "day", "imo_number", F.explode(F.array(
        F.struct(F.col("left").alias("at"), F.lit(-1).alias("step")),
        F.struct(F.col("arrived").alias("at"), F.lit(1).alias("step")))).alias("move"))
    # Of moves at the same time, the departures come first.
    present = F.sum("move.step").over(Window.partitionBy("port", "day").orderBy("move").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    return moves.withColumn("present", present).groupBy("port", "day").agg(
        F.count_distinct("imo_number").alias("vessels"), F.max("present").cast("long").alias("peak_vessels"))
