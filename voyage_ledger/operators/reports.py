"""Fleet reports over one voyage selection.

`filter_voyages` turns report parameters into one DataFrame; every report is
a small aggregation of it.  Demurrage and bunker totals travel on the
selection from the leg fact, so no report re-reads the legs or ships voyage
ids around.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyage_ledger import config


@dataclass(frozen=True)
class Selection:
    """Report parameters; bounds inclusive, an empty list means no limit."""

    start: dt.date = config.REPORT_START
    end: dt.date = config.REPORT_END
    tce_low: float = config.REPORT_TCE_LOW
    tce_high: float = config.REPORT_TCE_HIGH
    vessels: Sequence[str] = field(default_factory=tuple)
    cargoes: Sequence[str] = field(default_factory=tuple)
    charterers: Sequence[str] = field(default_factory=tuple)
    load_ports: Sequence[str] = field(default_factory=tuple)
    discharge_ports: Sequence[str] = field(default_factory=tuple)


def filter_voyages(star: DataFrame, sel: Selection = Selection()) -> DataFrame:
    """Voyages of the report base within the CP-date and TCE ranges and the
    name lists; a NULL CP date or TCE is never selected."""
    cond = F.col("cp_date").between(F.lit(sel.start), F.lit(sel.end)) & F.col("tce_usd").between(
        F.lit(float(sel.tce_low)), F.lit(float(sel.tce_high))
    )
    for column, values in (
        ("vessel_name", sel.vessels), ("cargo_grade", sel.cargoes), ("charterer_name", sel.charterers),
        ("load_port", sel.load_ports), ("discharge_port", sel.discharge_ports),
    ):
        if values:
            cond = cond & F.col(column).isin(list(values))
    return star.filter(cond)


def demurrage_per_voyage(selected: DataFrame) -> DataFrame:
    """Summed leg demurrage per selected voyage (NULL when no leg has any)."""
    return selected.select("voyage_id", "sum_dem")


def bunker_from_legs(selected: DataFrame) -> DataFrame:
    """Summed leg bunker cost per selected voyage."""
    return selected.select("voyage_id", "bunker_total_usd")


def filter_options(vessels: DataFrame, cargoes: DataFrame, charterers: DataFrame, ports: DataFrame) -> DataFrame:
    """Distinct names offered as filters, by dimension, sorted."""
    parts = [
        vessels.select(F.lit("vessel").alias("dimension"), F.col("vessel_name").alias("name")),
        cargoes.select(F.lit("cargo").alias("dimension"), F.col("cargo_grade").alias("name")),
        charterers.select(F.lit("charterer").alias("dimension"), F.col("charterer_name").alias("name")),
        ports.select(F.lit("port").alias("dimension"), F.col("port_name").alias("name")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("name").isNotNull()).distinct().orderBy("dimension", "name")


def tce_trend(selected: DataFrame, sel: Selection = Selection()) -> DataFrame:
    """Mean voyage TCE per CP month and year, and per day when the
    selection spans at most the daily-trend limit."""
    grains = [("month", "yyyy-MM"), ("year", "yyyy")]
    if (sel.end - sel.start).days <= config.DAILY_TREND_MAX_DAYS:
        grains.insert(0, ("day", "yyyy-MM-dd"))
    periods = F.array(*[
        F.struct(F.lit(g).alias("grain"), F.date_format("cp_date", fmt).alias("period")) for g, fmt in grains
    ])
    return (
        selected.select(F.inline(periods), "tce_usd")
        .groupBy("grain", "period").agg(F.avg("tce_usd").alias("mean_tce"))
    )


def vessel_pnl(selected: DataFrame) -> DataFrame:
    """Gross freight, demurrage outcome and other costs per vessel name."""
    dem = F.coalesce(F.col("sum_dem"), F.lit(0.0))
    return selected.groupBy("vessel_name").agg(
        F.sum("gross_freight_revenue_usd").alias("gross_freight_usd"),
        (-F.sum(dem)).alias("demurrage_outcome_usd"),
        (-F.sum(F.col("total_voyage_cost_usd") - dem)).alias("other_costs_usd"),
    )


def tce_by_cargo(selected: DataFrame) -> DataFrame:
    """Mean voyage TCE and voyage count per cargo grade."""
    return selected.groupBy("cargo_grade").agg(
        F.avg("tce_usd").alias("mean_tce"), F.count(F.lit(1)).alias("voyages")
    )


def route(load: str = "load_port", discharge: str = "discharge_port") -> F.Column:
    return F.concat(F.col(load), F.lit(" to "), F.col(discharge))


def top_routes(selected: DataFrame, k: int = 10) -> DataFrame:
    """The k routes with the highest summed net result; ties by route."""
    return (
        selected.groupBy(route().alias("route"))
        .agg(F.sum("net_voyage_result_usd").alias("total_net_usd"), F.count(F.lit(1)).alias("voyage_count"))
        .orderBy(F.desc("total_net_usd"), F.asc("route"))
        .limit(k)
    )


def demurrage_exposure(selected: DataFrame) -> DataFrame:
    """Demurrage income (positive) or cost per charterer, over all selected
    voyages and over disputed ones only."""
    value = -F.coalesce(F.col("sum_dem"), F.lit(0.0))
    views = F.array(
        F.struct(F.lit("all").alias("view")),
        F.when(F.col("dispute_flag"), F.struct(F.lit("disputed").alias("view"))),
    )
    return (
        selected.select("charterer_name", value.alias("v"), F.explode(F.filter(views, lambda x: x.isNotNull())).alias("w"))
        .groupBy(F.col("w.view").alias("view"), "charterer_name")
        .agg(F.sum("v").alias("exposure_usd"))
        .orderBy("view", F.desc("exposure_usd"), "charterer_name")
    )


def bunker_by_scrubber(selected: DataFrame) -> DataFrame:
    """Bunker spend per voyage (mean) and in total by scrubber fitting."""
    return (
        selected.groupBy(F.when(F.col("scrubber_flag"), F.lit("Yes")).otherwise(F.lit("No")).alias("scrubber"))
        .agg(
            F.avg("bunker_total_usd").alias("mean_bunker_usd"),
            F.sum("bunker_total_usd").alias("total_bunker_usd"),
            F.count(F.lit(1)).alias("voyages"),
        )
    )


def market_context(selected: DataFrame) -> DataFrame:
    """Mean Worldscale points and flat rate carried on the voyages, by CP month."""
    return selected.groupBy(F.date_format("cp_date", "yyyy-MM").alias("month")).agg(
        F.avg("ws_points").alias("mean_ws_points"), F.avg("flat_rate_usd_per_mt").alias("mean_flat_rate")
    )
