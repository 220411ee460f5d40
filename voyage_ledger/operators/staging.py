"""Typed staging tables.

Each function takes a raw all-text table and returns the declared types:
text trimmed, numbers, dates, times and flags parsed by the shared rules in
`voyage_ledger.functions`.  All are narrow projections: no shuffle, and
Catalyst prunes any column a later step does not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyage_ledger import config
from voyage_ledger.functions import (
    blank_to_null,
    fill_missing,
    is_missing,
    parse_date,
    parse_flag,
    parse_local_time,
    parse_number,
    parse_whole_number,
    strip,
)
from voyage_ledger.sources.sheets import sheet_table


def _text(name: str) -> Column:
    return strip(name).alias(name)


def stage_voyages(voyages: DataFrame) -> DataFrame:
    """Voyage export, typed.  A missing discharge port, country or region
    becomes `STS` (ship to ship), each on its own; `sts_transfer` is a flag
    and is not reconciled with the fill."""
    return voyages.select(
        _text("voyage_id"), _text("imo_number"), _text("vessel_name"), _text("vessel_type"),
        parse_date("cp_date").alias("cp_date"),
        parse_date("laycan_start").alias("laycan_start"),
        parse_date("laycan_end").alias("laycan_end"),
        parse_date("actual_load_date").alias("actual_load_date"),
        parse_date("actual_discharge_date").alias("actual_discharge_date"),
        _text("load_port"), _text("load_country"), _text("load_region"),
        fill_missing("discharge_port", config.STS).alias("discharge_port"),
        fill_missing("discharge_country", config.STS).alias("discharge_country"),
        fill_missing("discharge_region", config.STS).alias("discharge_region"),
        _text("cargo_grade"),
        parse_number("cargo_qty_mt").alias("cargo_qty_mt"),
        _text("charterer"),
        parse_flag("sts_transfer").alias("sts_transfer"),
        _text("ballast_origin"),
        parse_number("laden_days").alias("laden_days"),
        parse_number("ballast_days").alias("ballast_days"),
        F.col("row_no").cast("long").alias("row_no"),
    )


def stage_vessels(vessels: DataFrame) -> DataFrame:
    """Fleet export, typed; the scrubber flag is true only for `Y`."""
    return vessels.select(
        _text("imo_number"), _text("vessel_name"), _text("vessel_type"),
        parse_number("dwt_mt").alias("dwt_mt"),
        parse_whole_number("build_year").alias("build_year"),
        _text("flag_state"),
        parse_flag("scrubber_fitted").alias("scrubber_fitted"),
        F.col("row_no").cast("long").alias("row_no"),
    )


def stage_invoices(invoices: DataFrame) -> DataFrame:
    """Freight invoices, typed; currency and payment status keep their case."""
    return invoices.select(
        _text("invoice_id"), _text("voyage_id"), _text("imo_number"), _text("charterer"),
        parse_number("worldscale_points").alias("worldscale_points"),
        parse_number("flat_rate_usd_per_mt").alias("flat_rate_usd_per_mt"),
        parse_number("cargo_qty_mt").alias("cargo_qty_mt"),
        parse_number("overage_qty_mt").alias("overage_qty_mt"),
        parse_number("gross_freight_usd").alias("gross_freight_usd"),
        _text("currency"),
        parse_date("invoice_date").alias("invoice_date"),
        _text("payment_status"),
        parse_date("payment_date").alias("payment_date"),
    )


FEE_COLUMNS = ("agency_fee", "pilotage", "towage", "port_dues", "mooring")


def stage_port_costs(port_costs: DataFrame) -> DataFrame:
    """Port-call cost lines in local currency.  A missing port becomes `STS`;
    the call type is lower-cased and the currency upper-cased."""
    return port_costs.select(
        _text("port_call_id"), _text("voyage_id"),
        fill_missing("port", config.STS).alias("port"),
        F.lower(strip("port_type")).alias("port_type"),
        parse_date("call_date").alias("call_date"),
        *[parse_number(c).alias(c) for c in FEE_COLUMNS],
        parse_number("canal_transit").alias("canal_transit"),
        F.upper(strip("currency")).alias("currency"),
    )


def stage_bunker_stems(stems: DataFrame) -> DataFrame:
    """Bunker purchases, typed; costs are already in US dollars."""
    return stems.select(
        _text("stem_id"), _text("voyage_id"), _text("imo_number"), _text("bunker_port"),
        parse_date("stem_date").alias("stem_date"),
        F.when(~is_missing("grade"), strip("grade")).alias("grade"),
        parse_number("quantity_mt").alias("quantity_mt"),
        parse_number("price_usd_per_mt").alias("price_usd_per_mt"),
        parse_number("total_cost_usd").alias("total_cost_usd"),
        _text("supplier"),
        parse_flag("sts_stem").alias("sts_stem"),
    )


def stage_laytime(statements: DataFrame) -> DataFrame:
    """Laytime statements, typed.  Notice of readiness and commencement are
    zone-less local times; the amount stays NULL when it does not parse."""
    return statements.select(
        _text("laytime_id"), _text("voyage_id"), _text("imo_number"), _text("charterer"),
        parse_local_time("nor_tendered").alias("nor_tendered"),
        parse_local_time("commencement").alias("commencement"),
        parse_number("allowed_hours").alias("allowed_hours"),
        parse_number("used_hours").alias("used_hours"),
        parse_number("net_hours").alias("net_hours"),
        _text("statement_type"),
        parse_number("demurrage_rate_usd_day").alias("demurrage_rate_usd_day"),
        parse_number("amount_usd").alias("amount_usd"),
        parse_flag("disputed").alias("disputed"),
        _text("counterparty"),
    )


def stage_flat_rates(flat_rates: DataFrame) -> DataFrame:
    """Worldscale flat-rate list; repeated rows stay repeated."""
    return flat_rates.select(
        _text("load_port"), _text("discharge_port"), _text("month"),
        parse_number("flat_rate_usd_per_mt").alias("flat_rate_usd_per_mt"),
    )


def stage_open_positions(tracker_rows: DataFrame) -> DataFrame:
    """Open Positions sheet rows, typed.  Blank voyage reference, charterer,
    load port and grade become NULL; other blank text stays ''."""
    t = sheet_table(tracker_rows, config.OPEN_POSITIONS_SHEET, config.OPEN_POSITIONS_MARKERS,
                    config.OPEN_POSITIONS_LABELS)
    nullable = ("voy_ref", "charterer", "load_port", "grade")
    text = [c for c in ("vessel_raw", "voy_ref", "charterer", "load_port", "disch_port", "grade")]
    cols = [F.col("workbook"), F.col("row_no")]
    for c in text:
        cols.append((blank_to_null(c) if c in nullable else strip(c)).alias(c))
    for c in ("qty_mt", "ws_rate", "est_tce_usd_day"):
        cols.append(parse_number(c).alias(c))
    cols += [strip("status").alias("status"), strip("notes").alias("notes")]
    return t.select(*cols)


def stage_demurrage_claims(tracker_rows: DataFrame) -> DataFrame:
    """Demurrage Claims sheet rows, typed; repeats and rows without a
    reference are kept."""
    t = sheet_table(tracker_rows, config.CLAIMS_SHEET, config.CLAIMS_MARKERS, config.CLAIMS_LABELS)
    return t.select(
        "workbook", "row_no",
        *[blank_to_null(c).alias(c) for c in ("voy_ref", "vessel", "counterparty", "claim_type")],
        parse_number("claimed_usd").alias("claimed_usd"),
        parse_number("agreed_usd").alias("agreed_usd"),
        blank_to_null("status").alias("status"),
        parse_number("days_outstanding").alias("days_outstanding"),
    )


def stage_bunker_budget(tracker_rows: DataFrame) -> DataFrame:
    """Bunker Budget sheet rows, typed; the variance is read, not computed."""
    t = sheet_table(tracker_rows, config.BUDGET_SHEET, config.BUDGET_MARKERS, config.BUDGET_LABELS)
    return t.select(
        "workbook", "row_no",
        *[blank_to_null(c).alias(c) for c in ("voyage_id", "vessel", "grade")],
        *[parse_number(c).alias(c) for c in
          ("budget_mt", "budget_usd_per_mt", "actual_mt", "actual_usd_per_mt", "variance_usd")],
    )


# Reference SQL (DuckDB, raw tables as views) for the typed flat-rate list.
STAGE_FLAT_RATES_SQL = r"""
SELECT trim(load_port, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS load_port,
       trim(discharge_port, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS discharge_port,
       trim(month, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS month,
       CASE WHEN (flat_rate_usd_per_mt IS NULL OR lower(trim(flat_rate_usd_per_mt, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'na', 'n/a', 'null', 'none')) THEN NULL WHEN regexp_full_match(trim(replace(flat_rate_usd_per_mt, ',', ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(replace(flat_rate_usd_per_mt, ',', ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS flat_rate_usd_per_mt
FROM flat_rates
"""
