"""Cleaned text exports and currency conversion of port-call costs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyage_ledger import config
from voyage_ledger.functions import canonical_vessel_name, is_missing
from voyage_ledger.functions.money import AMOUNT_DECIMAL, currency_code, usd_rate
from voyage_ledger.operators.staging import FEE_COLUMNS


def _fill(c: str) -> F.Column:
    return F.when(is_missing(c), F.lit(config.STS)).otherwise(F.col(c)).alias(c)


def clean_voyages(voyages: DataFrame) -> DataFrame:
    """Voyage export as text, with a missing discharge port, country and
    region each replaced by `STS`; every other column exactly as given."""
    filled = {"discharge_port", "discharge_country", "discharge_region"}
    return voyages.select(*[_fill(c) if c in filled else F.col(c) for c in voyages.columns])


def clean_ports(port_costs: DataFrame) -> DataFrame:
    """Port-cost export as text, with a missing port replaced by `STS`."""
    return port_costs.select(*[_fill(c) if c == "port" else F.col(c) for c in port_costs.columns])


def _usd(amount: F.Column, rate: F.Column) -> F.Column:
    return (amount * rate).cast("double")


def _decimal_or_zero(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast(AMOUNT_DECIMAL), F.lit(0).cast(AMOUNT_DECIMAL))


def with_rate(staged_port_costs: DataFrame, rates: Mapping[str, str] = config.FX_RATES_TO_USD) -> DataFrame:
    """Every staged line with its `_rate` and its amounts in US dollars, all of
    them NULL in an unknown currency."""
    fees = _decimal_or_zero(FEE_COLUMNS[0])
    for c in FEE_COLUMNS[1:]:
        fees = fees + _decimal_or_zero(c)
    rate = usd_rate("currency", rates)
    return staged_port_costs.select(
        "*",
        rate.alias("_rate"),
        _usd(fees, rate).alias("fees_usd"),
        _usd(_decimal_or_zero("canal_transit"), rate).alias("canal_usd"),
    )


def usd_port_lines(staged_port_costs: DataFrame,
                   rates: Mapping[str, str] = config.FX_RATES_TO_USD) -> DataFrame:
    """Staged port-cost lines with a known currency, plus fees_usd and
    canal_usd: fees = (agency + pilotage + towage + dues + mooring) × rate and
    canal = canal × rate, a NULL part counting 0, in exact decimals."""
    return with_rate(staged_port_costs, rates).filter(F.col("_rate").isNotNull()).drop("_rate")


def convert_to_usd(staged_port_costs: DataFrame,
                   rates: Mapping[str, str] = config.FX_RATES_TO_USD) -> DataFrame:
    """Fees and canal cost of each port-cost line in US dollars; lines whose
    currency has no rate are left out (see `unknown_currency_lines`)."""
    return usd_port_lines(staged_port_costs, rates).select(
        "port_call_id", "voyage_id", "port_type", currency_code("currency").alias("currency"),
        "fees_usd", "canal_usd",
    )


def unknown_currency_lines(staged_port_costs: DataFrame,
                           rates: Mapping[str, str] = config.FX_RATES_TO_USD) -> DataFrame:
    """Port-cost lines whose currency has no rate (port_call_id, currency)."""
    return (
        staged_port_costs.filter(usd_rate("currency", rates).isNull())
        .select("port_call_id", "currency")
    )


def normalize_vessel_names(staged_positions: DataFrame) -> DataFrame:
    """Canonical fleet name for each distinct tracker spelling."""
    return (
        staged_positions.select("vessel_raw").filter(F.col("vessel_raw").isNotNull()).distinct()
        .select("vessel_raw", canonical_vessel_name("vessel_raw").alias("vessel"))
    )


# Reference SQL (DuckDB, raw tables as views) for the cleaned port-cost export.
CLEAN_PORTS_SQL = r"""
SELECT port_call_id, voyage_id,
       CASE WHEN (port IS NULL OR lower(trim(port, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'na', 'n/a', 'null', 'none')) THEN 'STS' ELSE port END AS port,
       port_type, call_date, agency_fee, pilotage, towage, port_dues, mooring, canal_transit, currency
FROM port_costs
"""
