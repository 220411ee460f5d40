"""Fleet analytics beyond the standard reports: completeness and ageing,
benchmarks and approximate quantiles, per-vessel sequences, rolling TCE,
trade-lane networks and roll-ups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voyage_ledger import config
from voyage_ledger.functions import strip
from voyage_ledger.functions.money import usd_rate
from voyage_ledger.operators.graph import connected_components
from voyage_ledger.operators.reports import route
from voyage_ledger.operators.sequence import previous_in_sequence
from voyage_ledger.operators.staging import FEE_COLUMNS


def _per_voyage_count(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("voyage_id")).agg(
        F.count(F.lit(1)).alias(name))


def voyage_completeness(staged_voyages: DataFrame, staged_invoices: DataFrame, staged_laytime: DataFrame,
                        staged_stems: DataFrame, staged_port_costs: DataFrame, positions: DataFrame,
                        staged_claims: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per voyage, the partner rows each source holds and whether the voyage
    is sound.  Each source is counted per voyage before it is joined."""
    out = staged_voyages.select("voyage_id")
    for df, key, name in (
        (staged_invoices, "voyage_id", "invoices"), (staged_laytime, "voyage_id", "statements"),
        (staged_stems, "voyage_id", "stems"), (staged_port_costs, "voyage_id", "port_lines"),
        (positions, "voy_ref", "positions"), (staged_claims, "voy_ref", "claims"),
    ):
        out = out.join(_per_voyage_count(df, key, name), "voyage_id", "left")
    out = out.join(enriched.select("voyage_id", F.lit(True).alias("_sound")), "voyage_id", "left")
    counts = ["invoices", "statements", "stems", "port_lines", "positions", "claims"]
    return out.select(
        "voyage_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce(F.col("_sound"), F.lit(False)).alias("sound"),
    )


def demurrage_vs_claims(staged_laytime: DataFrame, claims: DataFrame) -> DataFrame:
    """Stated laytime amounts beside the latest claim of the same voyage."""
    c = claims.withColumnRenamed("voy_ref", "voyage_id")
    settled = F.coalesce("agreed_usd", "claimed_usd")
    return (
        staged_laytime.filter(F.col("amount_usd").isNotNull())
        .select("laytime_id", "voyage_id", F.col("amount_usd").alias("statement_usd"))
        .join(c, "voyage_id")
        .select("laytime_id", "voyage_id", "statement_usd", "claimed_usd", "agreed_usd",
                settled.alias("settled_usd"), (F.abs("statement_usd") - settled).alias("diff_usd"))
    )


def audit_sample(star: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Up to k voyages per charterer, each equally likely, reproducible by
    seed.  The random order is a seeded hash of the voyage id, so the sample
    does not depend on partitioning, and the top-k filter lets Spark keep
    only k rows per charterer in each task before the shuffle."""
    key = F.xxhash64(F.col("voyage_id"), F.lit(int(seed)))
    w = Window.partitionBy("charterer_name").orderBy(key, "voyage_id")
    return (
        star.select("charterer_name", "voyage_id", "net_voyage_result_usd", F.row_number().over(w).alias("_k"))
        .filter(F.col("_k") <= k).drop("_k")
    )


def route_network_components(legs: DataFrame) -> DataFrame:
    """Ports grouped into networks joined by voyage legs."""
    edges = legs.filter(F.col("origin_port_id").isNotNull() & F.col("destination_port_id").isNotNull()).select(
        F.col("origin_port_id").alias("src"), F.col("destination_port_id").alias("dst"))
    cc = connected_components(edges)
    return cc.select(F.col("node").cast("int").alias("port_id"), F.col("component").cast("int").alias("component_id"),
                     "component_size")


def vessel_identity_groups(staged_positions: DataFrame, attached_positions: DataFrame,
                           staged_voyages: DataFrame, staged_vessels: DataFrame) -> DataFrame:
    """Vessel identities: tracker spellings, ERP names and IMO numbers that
    refer to one hull, found as connected components of the links between
    them (a spelling used on a voyage, a voyage's name and IMO, the fleet
    list's name and IMO)."""
    def node(kind: str, c: Column) -> Column:
        return F.when(c.isNotNull() & (c != ""), F.concat(F.lit(kind + ":"), c))

    v = staged_voyages.select("voyage_id", "vessel_name", "imo_number")
    spelled = attached_positions.filter(F.col("voy_ref").isNotNull()).select(
        "vessel_raw", F.col("voy_ref").alias("voyage_id")).join(v, "voyage_id")
    edges = (
        spelled.select(node("spelling", F.col("vessel_raw")).alias("src"), node("imo", F.col("imo_number")).alias("dst"))
        .unionByName(v.select(node("name", F.col("vessel_name")).alias("src"), node("imo", F.col("imo_number")).alias("dst")))
        .unionByName(staged_vessels.select(node("name", F.col("vessel_name")).alias("src"),
                                           node("imo", F.col("imo_number")).alias("dst")))
        .unionByName(attached_positions.select(node("spelling", F.col("vessel_raw")).alias("src"),
                                               node("imo", F.col("imo_number")).alias("dst")))
    )
    cc = connected_components(edges)
    parts = F.split(F.col("node"), ":", 2)
    return cc.select(
        parts[0].alias("node_type"), parts[1].alias("node_value"),
        F.col("component").alias("identity_id"), F.col("component_size").alias("identity_size"),
    )


def _voyage_sequence(staged_voyages: DataFrame) -> DataFrame:
    v = staged_voyages.filter(F.col("actual_load_date").isNotNull()).select(
        "voyage_id", "imo_number", "actual_load_date", "actual_discharge_date", "row_no",
        "discharge_port", "ballast_origin")
    return previous_in_sequence(
        v, ["imo_number"], ["actual_load_date", "row_no"],
        carry=["voyage_id", "actual_discharge_date", "discharge_port"],
    )


def vessel_idle_gaps(staged_voyages: DataFrame) -> DataFrame:
    """Idle days between a vessel's consecutive voyages (by load date, then
    export row); a negative gap flags overlapping voyages."""
    s = _voyage_sequence(staged_voyages)
    gap = F.datediff("actual_load_date", "prev_actual_discharge_date")
    return s.select("voyage_id", "imo_number", F.col("prev_voyage_id"), gap.alias("gap_days"),
                    (gap < 0).alias("overlap"))


def ballast_origin_check(staged_voyages: DataFrame) -> DataFrame:
    """Each voyage's ballast origin against the previous voyage's discharge
    port."""
    s = _voyage_sequence(staged_voyages).filter(
        F.col("prev_voyage_id").isNotNull() & F.col("ballast_origin").isNotNull())
    return s.select(
        "voyage_id", F.col("prev_discharge_port"), "ballast_origin",
        F.coalesce(strip("prev_discharge_port") == strip("ballast_origin"), F.lit(False)).alias("matches"),
    )


def rolling_tce_vessel(pnl: DataFrame, days: int = 90) -> DataFrame:
    """Trailing mean voyage TCE per vessel over the `days` CP days ending at
    each voyage's CP date.

    Voyages are first summed per vessel and CP day.  Days are then grouped
    in blocks of `days`; each daily row is also copied into the next block,
    so a window over one (vessel, block) partition sees every day it needs
    and holds at most 2 × `days` rows, however many voyages a vessel has.
    """
    v = pnl.filter(F.col("cp_date").isNotNull()).select("voyage_id", "imo_number", "cp_date", "tce_usd")
    daily = v.groupBy("imo_number", "cp_date").agg(
        F.sum("tce_usd").alias("s"), F.count("tce_usd").alias("c"), F.count(F.lit(1)).alias("n"))
    day_no = F.unix_date("cp_date").cast("long")
    block = F.floor(day_no / days).cast("long")
    copies = daily.select("*", day_no.alias("d"), block.alias("own"),
                          F.explode(F.array(block, block + 1)).alias("blk"))
    w = Window.partitionBy("imo_number", "blk").orderBy("d").rangeBetween(-(days - 1), 0)
    rolled = copies.select(
        "imo_number", "cp_date", "own", "blk",
        F.sum("s").over(w).alias("ws"), F.sum("c").over(w).alias("wc"), F.sum("n").over(w).alias("wn"),
    ).filter(F.col("own") == F.col("blk"))
    return v.join(rolled, ["imo_number", "cp_date"]).select(
        "voyage_id", "imo_number", "cp_date",
        F.when(F.col("wc") > 0, F.col("ws") / F.col("wc")).alias("rolling_tce"),
        F.col("wn").cast("long").alias("window_voyages"),
    )


def est_vs_actual_tce(estimates: DataFrame, pnl: DataFrame) -> DataFrame:
    """The commercial estimate beside the realised voyage TCE."""
    j = estimates.select(F.col("voy_ref").alias("voyage_id"), "est_tce").join(
        pnl.select("voyage_id", "tce_usd"), "voyage_id"
    ).filter(F.col("est_tce").isNotNull() & F.col("tce_usd").isNotNull())
    err = F.col("tce_usd") - F.col("est_tce")
    return j.select("voyage_id", "est_tce", "tce_usd", err.alias("error_usd"),
                    F.when(F.col("tce_usd") != 0, F.abs(err) / F.abs("tce_usd")).alias("abs_pct_error"))


def flat_rate_check(staged_invoices: DataFrame, staged_voyages: DataFrame, staged_rates: DataFrame,
                    tolerance: float = 0.005) -> DataFrame:
    """Each invoice's flat rate against the Worldscale list for the voyage's
    route and CP month."""
    listed = staged_rates.groupBy("load_port", "discharge_port", "month").agg(
        F.count_distinct("flat_rate_usd_per_mt").alias("_rates"), F.min("flat_rate_usd_per_mt").alias("_rate"))
    v = staged_voyages.select("voyage_id", "load_port", "discharge_port",
                              F.date_format("cp_date", "yyyy-MM").alias("month"))
    j = (
        staged_invoices.select("invoice_id", "voyage_id", F.col("flat_rate_usd_per_mt").alias("invoice_rate"))
        .join(v, "voyage_id")
        .join(listed, ["load_port", "discharge_port", "month"], "left")
    )
    status = (
        F.when(F.col("invoice_rate").isNull(), F.lit("no_invoice_rate"))
        .when(F.col("_rates").isNull() | (F.col("_rates") == 0), F.lit("no_rate"))
        .when(F.col("_rates") > 1, F.lit("ambiguous"))
        .when(F.abs(F.col("invoice_rate") - F.col("_rate")) <= tolerance, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return j.select("invoice_id", "voyage_id", "invoice_rate",
                    F.when(F.col("_rates") == 1, F.col("_rate")).alias("list_rate"), status.alias("status"))


def freight_arithmetic_check(staged_invoices: DataFrame, tolerance: float = config.RECONCILE_TOLERANCE_USD) -> DataFrame:
    """Gross freight recomputed as WS / 100 × flat rate × (quantity + overage)."""
    i = staged_invoices.filter(
        F.col("worldscale_points").isNotNull() & F.col("flat_rate_usd_per_mt").isNotNull()
        & F.col("cargo_qty_mt").isNotNull() & F.col("gross_freight_usd").isNotNull())
    expected = (F.col("worldscale_points") / 100 * F.col("flat_rate_usd_per_mt")
                * (F.col("cargo_qty_mt") + F.coalesce(F.col("overage_qty_mt"), F.lit(0.0))))
    diff = F.col("gross_freight_usd") - F.col("expected_usd")
    return i.select("invoice_id", expected.alias("expected_usd"), F.col("gross_freight_usd").alias("gross_usd"),
                    "gross_freight_usd").select(
        "invoice_id", "expected_usd", "gross_usd", diff.alias("diff_usd"), (F.abs(diff) > tolerance).alias("flagged"))


def laycan_compliance(staged_voyages: DataFrame) -> DataFrame:
    """Per charterer: voyages loaded within, before or after the laycan."""
    v = staged_voyages.filter(F.col("actual_load_date").isNotNull() & F.col("laycan_start").isNotNull()
                              & F.col("laycan_end").isNotNull())
    early = F.col("actual_load_date") < F.col("laycan_start")
    late = F.col("actual_load_date") > F.col("laycan_end")
    return v.groupBy(strip("charterer").alias("charterer")).agg(
        F.count(F.lit(1)).alias("voyages"), F.count_if(~early & ~late).alias("within"),
        F.count_if(early).alias("early"), F.count_if(late).alias("late"),
    ).withColumn("share_within", F.col("within") / F.col("voyages"))


def _bucket(age: Column, edges: list[tuple[int, str]], last: str) -> Column:
    expr = None
    for upper, label in edges:
        expr = F.when(age <= upper, F.lit(label)) if expr is None else expr.when(age <= upper, F.lit(label))
    return expr.otherwise(F.lit(last))


def invoice_aging(staged_invoices: DataFrame, as_of: dt.date = config.INVOICE_AGING_AS_OF) -> DataFrame:
    """Outstanding freight by charterer and age bucket at `as_of`."""
    i = staged_invoices.filter(
        F.col("payment_date").isNull() & F.col("invoice_date").isNotNull()
        & (F.col("invoice_date") <= F.lit(as_of))
        & ~F.coalesce(F.lower(strip("payment_status")) == "paid", F.lit(False)))
    age = F.datediff(F.lit(as_of), F.col("invoice_date"))
    bucket = _bucket(age, [(30, "0-30"), (60, "31-60"), (90, "61-90"), (180, "91-180")], ">180")
    return i.groupBy(strip("charterer").alias("charterer"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum(F.coalesce(F.col("gross_freight_usd"), F.lit(0.0))).alias("outstanding_usd"))


def claims_aging(staged_claims: DataFrame) -> DataFrame:
    """Open demurrage claims (latest row per voyage) by counterparty and
    days outstanding."""
    cols = ["counterparty", "claimed_usd", "status", "days_outstanding"]
    latest = (
        staged_claims.filter(F.col("voy_ref").isNotNull()).groupBy("voy_ref")
        .agg(F.max_by(F.struct(*cols), F.struct("workbook", "row_no")).alias("c"))
        .select("voy_ref", *[F.col(f"c.{c}").alias(c) for c in cols])
    )
    closed = F.coalesce(F.lower(strip("status")).isin("agreed", "settled", "rejected"), F.lit(False))
    d = F.col("days_outstanding")
    bucket = (F.when(d.isNull(), F.lit("unknown")).when(d <= 30, F.lit("0-30")).when(d <= 90, F.lit("31-90"))
              .when(d <= 180, F.lit("91-180")).otherwise(F.lit(">180")))
    return latest.filter(~closed).groupBy(strip("counterparty").alias("counterparty"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("claims"), F.sum(F.coalesce(F.col("claimed_usd"), F.lit(0.0))).alias("claimed_usd"))


def bunker_budget_variance(staged_budget: DataFrame, stems_per_voyage: DataFrame) -> DataFrame:
    """Budgeted bunker spend per voyage from the tracker against the stems."""
    b = staged_budget.filter(F.col("voyage_id").isNotNull()).groupBy(strip("voyage_id").alias("voyage_id")).agg(
        F.sum(F.coalesce(F.col("budget_mt") * F.col("budget_usd_per_mt"), F.lit(0.0))).alias("budget_usd"),
        F.sum(F.coalesce(F.col("variance_usd"), F.lit(0.0))).alias("sheet_variance_usd"))
    j = b.join(stems_per_voyage.select("voyage_id", "bunker_cost_usd"), "voyage_id", "left")
    stem = F.coalesce(F.col("bunker_cost_usd"), F.lit(0.0))
    return j.select("voyage_id", "budget_usd", stem.alias("stem_cost_usd"),
                    (stem - F.col("budget_usd")).alias("variance_usd"), "sheet_variance_usd")


def bunker_price_by_port_month(staged_stems: DataFrame) -> DataFrame:
    """Bunker volume and volume-weighted price by port, grade and month."""
    both = F.col("total_cost_usd").isNotNull() & F.col("quantity_mt").isNotNull()
    g = staged_stems.filter(F.col("stem_date").isNotNull()).groupBy(
        "bunker_port", "grade", F.date_format("stem_date", "yyyy-MM").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("stems"),
        F.sum(F.coalesce(F.col("quantity_mt"), F.lit(0.0))).alias("quantity_mt"),
        F.sum(F.when(both, F.col("total_cost_usd"))).alias("_cost"),
        F.sum(F.when(both, F.col("quantity_mt"))).alias("_qty"),
    )
    return g.select("bunker_port", "grade", "month", "stems", "quantity_mt",
                    F.when(F.col("_qty") != 0, F.col("_cost") / F.col("_qty")).alias("avg_price_usd_per_mt"))


def port_cost_benchmark(usd_lines: DataFrame) -> DataFrame:
    """USD port-call cost per port and call type."""
    return usd_lines.groupBy("port", "port_type").agg(
        F.count(F.lit(1)).alias("lines"), F.avg("fees_usd").alias("mean_fees_usd"),
        F.max("fees_usd").alias("max_fees_usd"), F.avg("canal_usd").alias("mean_canal_usd"))


def port_cost_quantiles(usd_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of USD fees per port and call
    type (each a value of the group, rank error at most 1/accuracy of it),
    from mergeable per-task sketches rather than sorted groups."""
    return usd_lines.groupBy("port", "port_type").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("fees_usd", [0.5, 0.9], accuracy).alias("_q"),
    ).select("port", "port_type", "lines", F.col("_q")[0].alias("p50_fees_usd"), F.col("_q")[1].alias("p90_fees_usd"))


def tce_quantiles_by_route(star: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of voyage TCE per route."""
    return star.filter(F.col("tce_usd").isNotNull()).groupBy(route().alias("route")).agg(
        F.count(F.lit(1)).alias("voyages"),
        F.percentile_approx("tce_usd", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    ).select("route", "voyages", F.col("_q")[0].alias("p25_tce"), F.col("_q")[1].alias("p50_tce"),
             F.col("_q")[2].alias("p75_tce"))


def approx_distinct_vessels_per_port(staged_port_costs: DataFrame, staged_voyages: DataFrame) -> DataFrame:
    """Port-cost lines per port and the number of distinct hulls calling there.
    Lines are first counted per port and hull, so a busy port is spread over
    many tasks and the count is exact."""
    j = staged_port_costs.select("voyage_id", "port").join(
        staged_voyages.select("voyage_id", "imo_number"), "voyage_id")
    return j.groupBy("port", "imo_number").agg(F.count(F.lit(1)).alias("calls")).groupBy("port").agg(
        F.sum("calls").alias("calls"), F.count("imo_number").alias("vessels"))


def top_ports_by_calls(staged_port_costs: DataFrame, k: int = 20) -> DataFrame:
    """The k ports with most port-cost lines and their share of all lines."""
    total = staged_port_costs.select(F.count(F.lit(1))).scalar()
    return (
        staged_port_costs.groupBy("port").agg(F.count(F.lit(1)).alias("calls"))
        .orderBy(F.desc("calls"), F.asc("port")).limit(k)
        .select("port", "calls", (F.col("calls") / total).alias("share"))
    )


def fx_exposure(staged_port_costs: DataFrame) -> DataFrame:
    """Port spend per currency and call year in local currency and USD."""
    local = None
    for c in (*FEE_COLUMNS, "canal_transit"):
        part = F.coalesce(F.col(c), F.lit(0.0))
        local = part if local is None else local + part
    g = staged_port_costs.groupBy(
        F.coalesce(F.upper(strip("currency")), F.lit("")).alias("currency"),
        F.year("call_date").alias("year"),
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum(local).alias("local_total"))
    return g.select("currency", "year", "lines", "local_total",
                    (F.col("local_total") * usd_rate("currency").cast("double")).alias("usd_total"))


def received_day() -> Column:
    """The day on which a broker message was received, NULL if it can't be read."""
    r = strip("received_at")
    iso = F.when(r.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.try_to_date(F.substring(r, 1, 10), "yyyy-MM-dd"))
    # 'Sat, 01 Jan 2022 00:07:57 +0000': the UTC date of that instant, taken
    # from epoch seconds so the session time zone does not matter.
    instant = F.try_to_timestamp(F.regexp_extract(r, r"^[A-Za-z]{3}, (.+)$", 1), F.lit("dd MMM yyyy HH:mm:ss Z"))
    rfc = F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))
    return F.coalesce(iso, F.when(r.rlike(r"^[A-Za-z]{3}, "), rfc))


def broker_daily_volume(messages: DataFrame) -> DataFrame:
    """Distinct broker messages and lines per received day and sender domain."""
    addr = F.col("from_addr")
    domain = F.when(F.instr(addr, "@") > 0, F.lower(strip(F.substring_index(addr, "@", -1))))
    return messages.groupBy(received_day().alias("day"), domain.alias("domain")).agg(
        F.count_distinct("message_id").alias("messages"), F.count(F.lit(1)).alias("lines"))


def pnl_rollup(pnl_full: DataFrame) -> DataFrame:
    """Fleet P&L by load region, CP year and quarter with subtotals per
    region and year, per region, and a grand total."""
    g = pnl_full.rollup(
        "load_region", F.year("cp_date").alias("year"), F.quarter("cp_date").alias("quarter")
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("voyages"),
        F.sum("gross_freight_revenue_usd").alias("revenue_usd"),
        F.sum("total_voyage_cost_usd").alias("cost_usd"),
        F.sum("net_voyage_result_usd").alias("net_usd"),
        F.sum("leg_days_total").alias("_days"),
    )
    level = (F.when(F.col("_gid") == 0, "quarter").when(F.col("_gid") == 1, "year")
             .when(F.col("_gid") == 3, "region").otherwise("total"))
    return g.select(level.alias("level"), "load_region", F.col("year").cast("int").alias("year"),
                    F.col("quarter").cast("int").alias("quarter"), "voyages", "revenue_usd", "cost_usd",
                    "net_usd", F.when(F.col("_days") != 0, F.col("net_usd") / F.col("_days")).alias("tce_usd"))


def charterer_scorecard(star_full: DataFrame, staged_invoices: DataFrame) -> DataFrame:
    """Per charterer: voyages, freight, mean TCE, demurrage, dispute share and
    mean days from invoice to payment."""
    pay = staged_invoices.filter(F.col("payment_date").isNotNull() & F.col("invoice_date").isNotNull()).groupBy(
        "voyage_id").agg(F.sum(F.datediff("payment_date", "invoice_date")).alias("_pd"),
                         F.count(F.lit(1)).alias("_pn"))
    j = star_full.join(pay, "voyage_id", "left")
    g = j.groupBy("charterer_name").agg(
        F.count(F.lit(1)).alias("voyages"),
        F.sum("gross_freight_revenue_usd").alias("revenue_usd"),
        F.avg("tce_usd").alias("mean_tce"),
        F.sum(F.coalesce(F.col("sum_dem"), F.lit(0.0))).alias("demurrage_usd"),
        F.count_if(F.coalesce(F.col("dispute_flag"), F.lit(False))).alias("_disputed"),
        F.sum("_pd").alias("_pd"), F.sum("_pn").alias("_pn"),
    )
    return g.select("charterer_name", "voyages", "revenue_usd", "mean_tce", "demurrage_usd",
                    (F.col("_disputed") / F.col("voyages")).alias("disputed_share"),
                    F.when(F.col("_pn") > 0, F.col("_pd") / F.col("_pn")).alias("mean_days_to_pay"))


def vessel_utilization(legs: DataFrame, staged_voyages: DataFrame) -> DataFrame:
    """Laden and ballast days, laden share and voyages per vessel and CP year."""
    cp = staged_voyages.select(F.col("voyage_id").alias("_vid"), F.year("cp_date").alias("year"))
    l = legs.withColumn("_vid", F.regexp_replace("voyage_id", "-(L|B)$", "")).join(cp, "_vid")
    g = l.groupBy("imo_number", "year").agg(
        F.count_if(F.col("leg_type") == "Laden").alias("voyages"),
        F.sum(F.when(F.col("leg_type") == "Laden", F.col("leg_days")).otherwise(0.0)).alias("laden_days"),
        F.sum(F.when(F.col("leg_type") == "Ballast", F.col("leg_days")).otherwise(0.0)).alias("ballast_days"),
    )
    tot = F.col("laden_days") + F.col("ballast_days")
    return g.select("imo_number", F.col("year").cast("int").alias("year"), "voyages", "laden_days", "ballast_days",
                    F.when(tot != 0, F.col("laden_days") / tot).alias("laden_share"))


# Reference SQL (DuckDB, raw tables as views) for the invoice freight recomputation.
FREIGHT_ARITHMETIC_CHECK_SQL = r"""
WITH p AS (
  SELECT trim(invoice_id, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS invoice_id,
         CASE WHEN (worldscale_points IS NULL OR lower(trim(worldscale_points, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'na', 'n/a', 'null', 'none')) THEN NULL WHEN regexp_full_match(trim(replace(worldscale_points, ',', ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(replace(worldscale_points, ',', ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS ws,
         CASE WHEN (flat_rate_usd_per_mt IS NULL OR lower(trim(flat_rate_usd_per_mt, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'na', 'n/a', 'null', 'none')) THEN NULL WHEN regexp_full_match(trim(replace(flat_rate_usd_per_mt, ',', ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(replace(flat_rate_usd_per_mt, ',', ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS flat,
         CASE WHEN (cargo_qty_mt IS NULL OR lower(trim(cargo_qty_mt, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'na', 'n/a', 'null', 'none')) THEN NULL WHEN regexp_full_match(trim(replace(cargo_qty_mt, ',', ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(replace(cargo_qty_mt, ',', ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS qty,
         CASE WHEN (overage_qty_mt IS NULL OR lower(trim(overage_qty_mt, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'na', 'n/a', 'null', 'none')) THEN NULL WHEN regexp_full_match(trim(replace(overage_qty_mt, ',', ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(replace(overage_qty_mt, ',', ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS ovg,
         CASE WHEN (gross_freight_usd IS NULL OR lower(trim(gross_freight_usd, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'na', 'n/a', 'null', 'none')) THEN NULL WHEN regexp_full_match(trim(replace(gross_freight_usd, ',', ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(replace(gross_freight_usd, ',', ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS gross
  FROM freight_invoices
), e AS (
  SELECT invoice_id, ws / 100 * flat * (qty + coalesce(ovg, 0)) AS expected_usd, gross AS gross_usd
  FROM p WHERE ws IS NOT NULL AND flat IS NOT NULL AND qty IS NOT NULL AND gross IS NOT NULL
)
SELECT invoice_id, expected_usd, gross_usd, gross_usd - expected_usd AS diff_usd,
       abs(gross_usd - expected_usd) > 1.0 AS flagged
FROM e
"""


# Reference SQL (DuckDB, raw tables as views) for the twenty busiest ports.
TOP_PORTS_BY_CALLS_SQL = r"""
WITH p AS (
  SELECT CASE WHEN (port IS NULL OR lower(trim(port, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'na', 'n/a', 'null', 'none')) THEN 'STS' ELSE trim(port, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS port FROM port_costs
), c AS (
  SELECT port, CAST(count(*) AS BIGINT) AS calls FROM p GROUP BY port
)
SELECT port, calls, calls / (SELECT count(*) FROM p) AS share
FROM c ORDER BY calls DESC, port ASC LIMIT 20
"""


# Reference SQL (DuckDB, raw tables as views) for loading within, before or after the laycan.
LAYCAN_COMPLIANCE_SQL = r"""
WITH v AS (
  SELECT trim(charterer, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS charterer,
         CASE WHEN regexp_full_match(substr(trim(actual_load_date, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(trim(actual_load_date, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), 1, 10) AS DATE) END AS ld,
         CASE WHEN regexp_full_match(substr(trim(laycan_start, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(trim(laycan_start, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), 1, 10) AS DATE) END AS ls,
         CASE WHEN regexp_full_match(substr(trim(laycan_end, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(trim(laycan_end, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), 1, 10) AS DATE) END AS le
  FROM voyages
)
SELECT charterer,
       CAST(count(*) AS BIGINT) AS voyages,
       CAST(count_if(ld >= ls AND ld <= le) AS BIGINT) AS within,
       CAST(count_if(ld < ls) AS BIGINT) AS early,
       CAST(count_if(ld > le) AS BIGINT) AS late,
       count_if(ld >= ls AND ld <= le) / count(*) AS share_within
FROM v WHERE ld IS NOT NULL AND ls IS NOT NULL AND le IS NOT NULL
GROUP BY charterer
"""


# Reference SQL (DuckDB, raw tables as views) for bunker volume and price by port, grade and month.
BUNKER_PRICE_BY_PORT_MONTH_SQL = r"""
WITH s AS (
  SELECT trim(bunker_port, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS bunker_port,
         CASE WHEN (grade IS NULL OR lower(trim(grade, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'na', 'n/a', 'null', 'none')) THEN NULL ELSE trim(grade, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS grade,
         CASE WHEN regexp_full_match(substr(trim(stem_date, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(trim(stem_date, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), 1, 10) AS DATE) END AS d,
         CASE WHEN (quantity_mt IS NULL OR lower(trim(quantity_mt, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'na', 'n/a', 'null', 'none')) THEN NULL WHEN regexp_full_match(trim(replace(quantity_mt, ',', ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(replace(quantity_mt, ',', ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS q,
         CASE WHEN (total_cost_usd IS NULL OR lower(trim(total_cost_usd, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'na', 'n/a', 'null', 'none')) THEN NULL WHEN regexp_full_match(trim(replace(total_cost_usd, ',', ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(replace(total_cost_usd, ',', ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS c
  FROM bunker_stems
)
SELECT bunker_port, grade, strftime(d, '%Y-%m') AS month,
       CAST(count(*) AS BIGINT) AS stems,
       sum(coalesce(q, 0)) AS quantity_mt,
       CASE WHEN sum(CASE WHEN q IS NOT NULL AND c IS NOT NULL THEN q END) <> 0
            THEN sum(CASE WHEN q IS NOT NULL AND c IS NOT NULL THEN c END)
                 / sum(CASE WHEN q IS NOT NULL AND c IS NOT NULL THEN q END) END AS avg_price_usd_per_mt
FROM s WHERE d IS NOT NULL
GROUP BY 1, 2, 3
"""
