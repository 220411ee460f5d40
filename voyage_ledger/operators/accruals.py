"""Month-end accruals of voyages that sail across month ends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def monthly_accruals(legs: DataFrame) -> DataFrame:
    """(voyage_id, month, freight_usd, bunker_usd, port_usd, demurrage_usd): each
    voyage's freight and costs in the calendar months in which it sailed.

    A leg's amounts are spread evenly over its days, the last one excluded; a leg
    without an end after its start belongs to its first day.  A month's share is
    its days in the leg over all days of the leg, so a voyage's months add up to
    its totals."""
    start = F.col("start_date")
    end = F.when(F.col("end_date") > start, F.col("end_date")).otherwise(F.date_add(start, 1))
    first, last = F.trunc(start, "month"), F.trunc(F.date_sub(end, 1), "month")
    months = legs.select(
        F.regexp_replace("voyage_id", "-[LB]$", "").alias("voyage_id"), start.alias("start"), end.alias("end"),
        F.col("allocated_freight_usd").alias("freight"), F.col("bunker_cost_usd").alias("bunker"),
        (F.col("port_cost_usd") + F.col("canal_transit_usd")).alias("port"),
        F.coalesce("demurrage_cost_usd", F.lit(0.0)).alias("demurrage"),
        F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    days = F.date_diff(F.least("end", F.add_months("month", 1)), F.greatest("start", "month"))
    share = days / F.date_diff("end", "start")
    return months.groupBy("voyage_id", F.date_format("month", "yyyy-MM").alias("month")).agg(
        *[F.sum(F.col(c) * share).alias(f"{c}_usd") for c in ("freight", "bunker", "port", "demurrage")])
