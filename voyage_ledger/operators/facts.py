"""Voyage-leg fact, voyage profit and loss and the report base.

Every partner table is first reduced to one row per voyage (invoices,
statements, stems, port-cost lines), so the joins that follow are 1:1 on the
voyage id and cannot fan out.  All of them are keyed on the same trimmed
voyage id, so the voyages are shuffled once and each later sort-merge join
reuses that partitioning.  The two legs and the voyage P&L are then computed
from one wide row per voyage without a further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyage_ledger import config
from voyage_ledger.operators.dimensions import ballast_start
from voyage_ledger.operators.sequence import dense_number


def bunker_per_voyage(staged_stems: DataFrame) -> DataFrame:
    """Total stem cost per voyage (NULL costs count 0, repeats counted) and
    one of its fuel grades: the non-NULL grade of the lowest stem id."""
    return staged_stems.groupBy("voyage_id").agg(
        F.sum(F.coalesce(F.col("total_cost_usd"), F.lit(0.0))).alias("bunker_cost_usd"),
        F.min(F.when(F.col("grade").isNotNull(), F.struct("stem_id", "grade")))["grade"].alias("bunker_grade"),
    )


def port_costs_per_voyage(usd_lines: DataFrame) -> DataFrame:
    """USD fees and canal cost per voyage and call type, every type kept."""
    return usd_lines.groupBy("voyage_id", "port_type").agg(
        F.sum("fees_usd").alias("fees_usd"), F.sum("canal_usd").alias("canal_usd")
    )


def resolve_port_keys(staged_voyages: DataFrame, ports: DataFrame) -> DataFrame:
    """Load, discharge and ballast-origin port ids of each voyage.

    Keys compare case-sensitively with NULL equal to NULL.  A discharge port
    whose name and country are both `STS` resolves to the virtual port when
    one exists, otherwise to the real port with the same three values."""
    p = ports.select("port_id", "port_name", "country", "region", "is_virtual_port")

    def lookup(prefix: str, virtual: bool) -> DataFrame:
        return p.filter(F.col("is_virtual_port") == F.lit(virtual)).select(
            F.col("port_id").alias(f"{prefix}_id"), F.col("port_name").alias(f"{prefix}_n"),
            F.col("country").alias(f"{prefix}_c"), F.col("region").alias(f"{prefix}_r"),
        )

    v = staged_voyages.select(
        "voyage_id", "load_port", "load_country", "load_region", "discharge_port",
        "discharge_country", "discharge_region", "ballast_origin",
    )

    def key(prefix: str, name: Column, country: Column, region: Column) -> Column:
        return (
            name.eqNullSafe(F.col(f"{prefix}_n")) & country.eqNullSafe(F.col(f"{prefix}_c"))
            & region.eqNullSafe(F.col(f"{prefix}_r"))
        )

    null = F.lit(None).cast("string")
    dp, dc, dr = F.col("discharge_port"), F.col("discharge_country"), F.col("discharge_region")
    j = (
        v.join(lookup("lp", False), key("lp", F.col("load_port"), F.col("load_country"), F.col("load_region")), "left")
        .join(lookup("dv", True), key("dv", dp, dc, dr) & (dp == config.STS) & (dc == config.STS), "left")
        .join(lookup("dr", False), key("dr", dp, dc, dr), "left")
        .join(lookup("bp", False), key("bp", F.col("ballast_origin"), null, null)
              & F.col("ballast_origin").isNotNull(), "left")
    )
    return j.select(
        "voyage_id",
        F.col("lp_id").cast("int").alias("load_port_id"),
        F.coalesce("dv_id", "dr_id").cast("int").alias("discharge_port_id"),
        F.col("bp_id").cast("int").alias("ballast_port_id"),
    )


REQUIRED_VOYAGE_FIELDS = ("actual_load_date", "laden_days", "ballast_days", "charterer", "cargo_grade", "load_port")


def voyage_base(staged_voyages: DataFrame, staged_invoices: DataFrame, laytime: DataFrame,
                stems_per_voyage: DataFrame, staged_port_lines: DataFrame, usd_lines: DataFrame,
                estimates: DataFrame, charterers: DataFrame, cargoes: DataFrame,
                port_keys: DataFrame) -> DataFrame:
    """Every voyage with its partners reduced to one row each, the reasons
    it is unsound (empty array when sound) and its export position `n`.

    `laytime` is the statements with their usable amounts
    (`linkage.laytime_with_claims`).
    """
    # Only voyages with exactly one invoice and one statement are used, so
    # a per-column min is that row's value; fixed-width buffers keep these
    # reductions in hash aggregation (no sort).
    inv = staged_invoices.groupBy("voyage_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.min("gross_freight_usd").alias("inv_gross"),
        F.min("worldscale_points").alias("inv_ws"),
        F.min("flat_rate_usd_per_mt").alias("inv_flat"),
    )
    lay = laytime.groupBy("voyage_id").agg(
        F.count(F.lit(1)).alias("statements"),
        F.min("amount_usd").alias("lay_amount"),
        F.min("nor_tendered").alias("lay_nor"),
        F.min("net_hours").alias("lay_net_hours"),
        F.max("disputed").alias("lay_disputed"),
    )
    lines_all = staged_port_lines.groupBy("voyage_id").agg(
        F.count(F.lit(1)).alias("port_lines"),
    )
    usd = usd_lines.groupBy("voyage_id").agg(
        F.count(F.lit(1)).alias("known_lines"),
        F.sum(F.when(F.col("port_type") == "load", F.col("fees_usd"))).alias("load_fees_usd"),
        F.sum(F.when(F.col("port_type") == "load", F.col("canal_usd"))).alias("load_canal_usd"),
        F.sum(F.when(F.col("port_type") == "discharge", F.col("fees_usd"))).alias("discharge_fees_usd"),
        F.sum(F.when(F.col("port_type") == "discharge", F.col("canal_usd"))).alias("discharge_canal_usd"),
    )
    v = dense_number(staged_voyages, "row_no", "n")
    j = (
        v.join(inv, "voyage_id", "left")
        .join(lay, "voyage_id", "left")
        .join(stems_per_voyage, "voyage_id", "left")
        .join(lines_all, "voyage_id", "left")
        .join(usd, "voyage_id", "left")
        .join(estimates.select(F.col("voy_ref").alias("voyage_id"), "est_tce"), "voyage_id", "left")
        .join(port_keys, "voyage_id", "left")
        .join(charterers.select(F.col("charterer_name").alias("charterer"), "charterer_id"), "charterer", "left")
        .join(cargoes.select("cargo_grade", "cargo_id"), "cargo_grade", "left")
    )
    return with_reasons(j)


def with_reasons(joined: DataFrame) -> DataFrame:
    """Voyages with their partners' columns and `unsound_reasons`, an array."""
    reasons = [
        F.when(F.col("invoices").isNull(), F.lit("no_invoice")),
        F.when(F.col("invoices") > 1, F.lit("several_invoices")),
        F.when(F.col("statements").isNull(), F.lit("no_laytime")),
        F.when(F.col("statements") > 1, F.lit("several_laytimes")),
        F.when((F.col("statements") == 1) & F.col("lay_amount").isNull(), F.lit("no_usable_amount")),
        F.when((F.col("statements") == 1) & F.col("lay_nor").isNull(), F.lit("no_nor_tendered")),
        F.when((F.col("statements") == 1) & F.col("lay_net_hours").isNull(), F.lit("no_net_hours")),
        *[F.when(F.col(c).isNull(), F.lit(f"no_{c}")) for c in REQUIRED_VOYAGE_FIELDS],
        F.when(F.coalesce(F.col("port_lines"), F.lit(0)) != F.coalesce(F.col("known_lines"), F.lit(0)),
               F.lit("unknown_currency")),
    ]
    return joined.select(
        "*",
        F.filter(F.array(*reasons), lambda r: r.isNotNull()).alias("unsound_reasons"),
    )


def sound_voyages(base: DataFrame) -> DataFrame:
    return base.filter(F.size("unsound_reasons") == 0)


def unsound_voyages(base: DataFrame) -> DataFrame:
    """Voyages left out of the fact, one row per reason."""
    return base.filter(F.size("unsound_reasons") > 0).select(
        "voyage_id", F.explode("unsound_reasons").alias("reason")
    )


ENRICHED_COLUMNS = (
    "voyage_id", "row_no", "charterer_id", "cargo_id", "load_port_id", "discharge_port_id", "ballast_port_id",
    "gross_freight_usd", "ws_points", "flat_rate_usd_per_mt", "bunker_cost_usd", "bunker_grade",
    "load_fees_usd", "load_canal_usd", "discharge_fees_usd", "discharge_canal_usd", "est_tce",
)


def _enriched(base: DataFrame) -> DataFrame:
    """Sound voyages with the enriched money and ids, keeping every base
    column the leg split needs."""
    zero = F.lit(0.0)
    return sound_voyages(base).select(
        "voyage_id", "row_no", "n", "imo_number", "cp_date", "actual_load_date", "actual_discharge_date",
        "laden_days", "ballast_days", "sts_transfer", "load_region",
        F.col("lay_amount").alias("amount_usd"), F.col("lay_net_hours").alias("net_hours"),
        F.col("lay_nor").alias("nor_tendered"), F.col("lay_disputed").alias("disputed"),
        F.col("charterer_id").cast("int").alias("charterer_id"),
        F.col("cargo_id").cast("int").alias("cargo_id"),
        "load_port_id", "discharge_port_id", "ballast_port_id",
        F.col("inv_gross").alias("gross_freight_usd"),
        F.coalesce(F.col("inv_ws"), zero).alias("ws_points"),
        F.coalesce(F.col("inv_flat"), zero).alias("flat_rate_usd_per_mt"),
        F.coalesce(F.col("bunker_cost_usd"), zero).alias("bunker_cost_usd"),
        "bunker_grade",
        F.coalesce(F.col("load_fees_usd"), zero).alias("load_fees_usd"),
        F.coalesce(F.col("load_canal_usd"), zero).alias("load_canal_usd"),
        F.coalesce(F.col("discharge_fees_usd"), zero).alias("discharge_fees_usd"),
        F.coalesce(F.col("discharge_canal_usd"), zero).alias("discharge_canal_usd"),
        "est_tce",
    )


def enrich_voyages(base: DataFrame) -> DataFrame:
    """One wide row per sound voyage, ready for the leg split."""
    return _enriched(base).select(*ENRICHED_COLUMNS)


LEG_COLUMNS = (
    "leg_id", "voyage_id", "leg_type", "imo_number", "charterer_id", "cargo_id", "origin_port_id",
    "destination_port_id", "start_date", "end_date", "leg_days", "sts_transfer", "disputed",
    "bunker_grade", "ws_points", "flat_rate_usd_per_mt", "est_tce",
)
LEG_SCHEMA = (
    "leg_id long, voyage_id string, leg_type string, imo_number string, charterer_id int, cargo_id int, origin_port_id int, "
    "destination_port_id int, start_date date, end_date date, leg_days double, sts_transfer boolean, disputed boolean, "
    "bunker_grade string, ws_points double, flat_rate_usd_per_mt double, est_tce double, allocated_freight_usd double, "
    "bunker_cost_usd double, port_cost_usd double, canal_transit_usd double, demurrage_cost_usd double, tce double"
)
MONEY_COLUMNS = (
    "allocated_freight_usd", "bunker_cost_usd", "port_cost_usd", "canal_transit_usd",
    "demurrage_cost_usd", "tce",
)


def _legs_frame(base: DataFrame) -> DataFrame:
    """Sound voyages with a `legs` array: the laden leg, then the ballast leg,
    each with its ids, ports, dates, days and money."""
    j = _enriched(base)
    total = F.col("laden_days") + F.col("ballast_days")

    def share(days: Column) -> Column:
        return F.when(total == 0, F.lit(0.0)).otherwise(days / total)

    signed = F.when(F.col("net_hours") < 0, F.abs("amount_usd")).otherwise(-F.abs("amount_usd"))
    on_ballast = F.to_date("nor_tendered") == F.col("actual_load_date")

    def leg(kind: str) -> Column:
        laden = kind == "Laden"
        days = F.col("laden_days") if laden else F.col("ballast_days")
        freight = F.col("gross_freight_usd") * share(days)
        bunker = F.col("bunker_cost_usd") * share(days)
        port = F.col("discharge_fees_usd") if laden else F.col("load_fees_usd")
        canal = F.col("discharge_canal_usd") if laden else F.col("load_canal_usd")
        dem = F.when(~on_ballast, signed) if laden else F.when(on_ballast, signed)
        net = freight - F.coalesce(dem, F.lit(0.0)) - bunker - port - canal
        tce = F.when(days != 0, net / days)
        return F.struct(
            ((2 * F.col("n") - 1) if laden else (2 * F.col("n"))).cast("long").alias("leg_id"),
            F.concat(F.col("voyage_id"), F.lit("-L" if laden else "-B")).alias("voyage_id"),
            F.lit(kind).alias("leg_type"),
            F.col("imo_number"),
            F.col("charterer_id"), F.col("cargo_id"),
            (F.col("load_port_id") if laden else F.col("ballast_port_id")).alias("origin_port_id"),
            (F.col("discharge_port_id") if laden else F.col("load_port_id")).alias("destination_port_id"),
            (F.col("actual_load_date") if laden else ballast_start()).alias("start_date"),
            (F.col("actual_discharge_date") if laden else F.col("actual_load_date")).alias("end_date"),
            days.alias("leg_days"),
            F.col("sts_transfer"), F.col("disputed"), F.col("bunker_grade"),
            F.col("ws_points"), F.col("flat_rate_usd_per_mt"), F.col("est_tce"),
            freight.alias("allocated_freight_usd"), bunker.alias("bunker_cost_usd"),
            port.alias("port_cost_usd"), canal.alias("canal_transit_usd"),
            dem.alias("demurrage_cost_usd"), tce.alias("tce"),
        )

    return j.select(
        "voyage_id", "imo_number", "cp_date", "load_region", "disputed", "ws_points",
        "flat_rate_usd_per_mt", "charterer_id", "cargo_id", "load_port_id", "discharge_port_id",
        F.array(leg("Laden"), leg("Ballast")).alias("legs"),
    )


def split_legs(base: DataFrame) -> DataFrame:
    """Two legs per sound voyage: ids, ports, dates and days."""
    return _legs_frame(base).select(F.inline("legs")).select(*LEG_COLUMNS)


def voyage_legs(base: DataFrame) -> DataFrame:
    """The complete leg fact: split legs plus allocated freight and bunker,
    port costs, signed demurrage and leg TCE."""
    return _legs_frame(base).select(F.inline("legs")).select(*LEG_COLUMNS, *MONEY_COLUMNS)


def voyage_pnl_full(base: DataFrame, vessels: DataFrame) -> DataFrame:
    """Voyage P&L with the extra columns reports need: total leg days, load
    region and the laden leg's dimension ids."""
    lf = _legs_frame(base)
    laden, ballast = F.col("legs")[0], F.col("legs")[1]

    def both(field: str) -> Column:
        return laden[field] + ballast[field]

    def cost(leg: Column) -> Column:
        return (leg["bunker_cost_usd"] + leg["port_cost_usd"] + leg["canal_transit_usd"]
                + F.coalesce(leg["demurrage_cost_usd"], F.lit(0.0)))

    revenue = both("allocated_freight_usd")
    total_cost = cost(laden) + cost(ballast)
    days = both("leg_days")
    pnl = lf.select(
        "voyage_id", "imo_number", "cp_date",
        revenue.alias("gross_freight_revenue_usd"),
        total_cost.alias("total_voyage_cost_usd"),
        (revenue - total_cost).alias("net_voyage_result_usd"),
        F.when(days != 0, (revenue - total_cost) / days).alias("tce_usd"),
        F.col("disputed").alias("dispute_flag"),
        "ws_points", "flat_rate_usd_per_mt",
        days.alias("leg_days_total"),
        F.when(
            laden["demurrage_cost_usd"].isNotNull() | ballast["demurrage_cost_usd"].isNotNull(),
            F.coalesce(laden["demurrage_cost_usd"], F.lit(0.0)) + F.coalesce(ballast["demurrage_cost_usd"], F.lit(0.0)),
        ).alias("sum_dem"),
        (F.coalesce(laden["bunker_cost_usd"], F.lit(0.0)) + F.coalesce(ballast["bunker_cost_usd"], F.lit(0.0))).alias("bunker_total_usd"),
        "load_region", "charterer_id", "cargo_id", "load_port_id", "discharge_port_id",
    )
    flags = vessels.select("imo_number", F.col("scrubber_fitted").alias("scrubber_flag"))
    return pnl.join(flags, "imo_number", "left")


PNL_COLUMNS = (
    "voyage_id", "imo_number", "cp_date", "gross_freight_revenue_usd", "total_voyage_cost_usd",
    "net_voyage_result_usd", "tce_usd", "dispute_flag", "scrubber_flag", "ws_points",
    "flat_rate_usd_per_mt",
)


def voyage_pnl(pnl_full: DataFrame) -> DataFrame:
    """Revenue, cost, net result and TCE (net over total leg days) per voyage."""
    return pnl_full.select(*PNL_COLUMNS)


def voyage_star_full(pnl_full: DataFrame, vessels: DataFrame, cargoes: DataFrame,
                     charterers: DataFrame, ports: DataFrame) -> DataFrame:
    """Voyage P&L with vessel, cargo, charterer and laden-leg port names;
    inner joins, so a voyage missing any of them is dropped."""
    lp = ports.select(F.col("port_id").alias("load_port_id"), F.col("port_name").alias("load_port"))
    dp = ports.select(F.col("port_id").alias("discharge_port_id"), F.col("port_name").alias("discharge_port"))
    return (
        pnl_full.join(vessels.select("imo_number", "vessel_name"), "imo_number")
        .join(cargoes, "cargo_id")
        .join(charterers, "charterer_id")
        .join(lp, "load_port_id")
        .join(dp, "discharge_port_id")
    )


STAR_COLUMNS = (
    "voyage_id", "vessel_name", "cargo_grade", "charterer_name", "load_port", "discharge_port",
    "cp_date", "net_voyage_result_usd", "tce_usd", "imo_number", "gross_freight_revenue_usd",
    "total_voyage_cost_usd", "dispute_flag", "scrubber_flag", "ws_points", "flat_rate_usd_per_mt",
)


def voyage_star(star_full: DataFrame) -> DataFrame:
    return star_full.select(*STAR_COLUMNS)
