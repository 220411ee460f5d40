"""What has changed between the mart of an earlier date and today's.

Both marts are built and published as versions of one mart folder, so the
earlier one stays readable, and then compared by voyage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyage_ledger import config
from voyage_ledger.functions import parse_date, parse_local_time
from voyage_ledger.plans.jobs import MART_TABLES, new_version, publish, read_mart
from voyage_ledger.plans.workbench import Workbench
from voyage_ledger.sources.tables import RawTables

#: The date by which the records of each table are known.
_KNOWN_BY = {"voyages": "cp_date", "freight_invoices": "invoice_date", "laytime_statements": "nor_tendered",
             "bunker_stems": "stem_date", "port_costs": "call_date"}


def records_until(raw: RawTables, last: dt.date) -> RawTables:
    """The records dated `last` or earlier, or without a date; vessels, rates and
    workbooks in full."""
    frames = {name: raw[name] for name in ("vessels", "tracker_rows", "flat_rates", "broker_feed")}
    for name, column in _KNOWN_BY.items():
        day = F.to_date(parse_local_time(column)) if column == "nor_tendered" else parse_date(column)
        frames[name] = raw[name].filter(day.isNull() | (day <= F.lit(last)))
    return RawTables(raw.spark, raw.source_dir, overrides=frames)


def publish_results(spark: SparkSession, tables: Workbench, mart_dir: str) -> str:
    """Publishes the mart tables and the voyage results as a new version."""
    version = new_version()
    for name in (*MART_TABLES, "voyage_pnl"):
        getattr(tables, name).write.parquet(f"{mart_dir.rstrip('/')}/{version}/{name}")
    publish(spark, mart_dir, version)
    return version


def changed_results(before: DataFrame, after: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """(voyage_id, change, revenue_before, cost_before, revenue_after, cost_after)
    of voyages that were added, removed, or restated: revenue or cost differs by
    more than `tolerance` or is known in only one of them."""
    def side(results: DataFrame, name: str) -> DataFrame:
        return results.select("voyage_id", F.col("gross_freight_revenue_usd").alias(f"revenue_{name}"),
                              F.col("total_voyage_cost_usd").alias(f"cost_{name}"), F.lit(True).alias(f"_{name}"))

    def differs(amount: str):
        old, new = F.col(f"{amount}_before"), F.col(f"{amount}_after")
        return F.coalesce(F.abs(old - new) > tolerance, old.isNull() != new.isNull())

    change = (F.when(F.col("_before").isNull(), "added").when(F.col("_after").isNull(), "removed")
              .when(differs("revenue") | differs("cost"), "restated"))
    return side(before, "before").join(side(after, "after"), "voyage_id", "full").withColumn("change", change).filter(
        F.col("change").isNotNull()).select("voyage_id", "change", "revenue_before", "cost_before", "revenue_after", "cost_after")


def mart_changes(spark: SparkSession, today: Workbench, mart_dir: str, earlier: dt.date = dt.date(2024, 6, 30),
                 rates: Mapping[str, str] = {**config.FX_RATES_TO_USD, "EUR": "1.10"}) -> DataFrame:
    """Publishes the mart as of `earlier`, at the `rates` of that time, and then
    today's, and returns what has changed."""
    then = Workbench(spark, raw=records_until(today.raw, earlier), rates=rates)
    versions = [publish_results(spark, tables, mart_dir) for tables in (then, today)]
    return changed_results(*[read_mart(spark, mart_dir, "voyage_pnl", version) for version in versions])
