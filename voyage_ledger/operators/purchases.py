"""What is paid for fuel, and what is not earned from freight and claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voyage_ledger.functions.text import strip


def bunker_price_moves(staged_stems: DataFrame) -> DataFrame:
    """(stem_id, last_date, last_price, extra_cost_usd): every fuel purchase
    against the mean price of the last earlier day on which anyone bought the
    same grade at the same port.

    Purchases are reduced to one row per port, grade and day before days are put
    in order, so a port with most of the purchases has at most its days in one
    task.  Exact repeats count once; purchases without a date, price, grade or
    port are left out."""
    stems = staged_stems.select("stem_id", strip("bunker_port").alias("port"), strip("grade").alias("grade"), "stem_date",
                                "price_usd_per_mt", "quantity_mt", *[c for c in staged_stems.columns if c not in (
                                    "stem_id", "bunker_port", "grade", "stem_date", "price_usd_per_mt", "quantity_mt")])
    stems = stems.distinct().filter((F.col("port") != "") & F.col("grade").isNotNull() & F.col("stem_date").isNotNull()
                                    & F.col("price_usd_per_mt").isNotNull())
    days = stems.groupBy("port", "grade", "stem_date").agg(F.avg("price_usd_per_mt").alias("price"))
    order = Window.partitionBy("port", "grade").orderBy("stem_date")
    earlier = days.select("port", "grade", "stem_date", F.lag("stem_date").over(order).alias("last_date"),
                          F.lag("price").over(order).alias("last_price"))
    return stems.join(earlier, ["port", "grade", "stem_date"]).select(
        "stem_id", "last_date", "last_price",
        ((F.col("price_usd_per_mt") - F.col("last_price")) * F.col("quantity_mt")).alias("extra_cost_usd"))


def revenue_leakage(staged_voyages: DataFrame, staged_invoices: DataFrame, arithmetic: DataFrame, claims: DataFrame) -> DataFrame:
    """(voyage_id, invoiced, underbilled_usd, conceded_usd, leakage_usd) of every
    voyage that was not invoiced or lost money: freight billed below its own
    terms (`arithmetic`, the recomputed invoices) and demurrage settled below the
    sum claimed (`claims`, the latest per voyage).

    Of several invoices the one with the greatest id counts.  Billing too much
    never offsets a loss."""
    zero = F.lit(0.0)
    last = staged_invoices.groupBy("voyage_id").agg(F.max("invoice_id").alias("invoice_id"), F.lit(True).alias("billed"))
    short = arithmetic.filter("flagged").select("invoice_id", (-F.col("diff_usd")).alias("short"))
    conceded = claims.select(F.col("voy_ref").alias("voyage_id"), (F.col("claimed_usd") - F.col("agreed_usd")).alias("conceded"))
    rows = staged_voyages.select("voyage_id").join(last.join(short, "invoice_id", "left"), "voyage_id", "left").join(
        conceded, "voyage_id", "left").select(
        "voyage_id", F.coalesce("billed", F.lit(False)).alias("invoiced"),
        F.greatest(F.coalesce("short", zero), zero).alias("underbilled_usd"),
        F.greatest(F.coalesce("conceded", zero), zero).alias("conceded_usd"))
    return rows.withColumn("leakage_usd", F.col("underbilled_usd") + F.col("conceded_usd")).filter(
        ~F.col("invoiced") | (F.col("leakage_usd") > 0))
