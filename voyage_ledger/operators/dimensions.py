"""Dimensions of the voyage star schema.

Dimension tables hold distinct categorical keys (ports, charterers, cargo
grades, hulls, calendar dates), so they stay small however large the fact
grows; the joins that use them are broadcast by adaptive execution once their
runtime size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyage_ledger import config
from voyage_ledger.functions import strip
from voyage_ledger.operators.sequence import number_in_order


def _port_rows(df: DataFrame, name: str, country=None, region=None, virtual=None) -> DataFrame:
    name_c = strip(F.col(name))
    return df.select(
        name_c.alias("port_name"),
        (strip(F.col(country)) if country else F.lit(None).cast("string")).alias("country"),
        (strip(F.col(region)) if region else F.lit(None).cast("string")).alias("region"),
        (virtual if virtual is not None else F.lit(False)).alias("is_virtual_port"),
    ).filter(F.col("port_name").isNotNull() & (F.col("port_name") != ""))


def dim_port(staged_voyages: DataFrame, staged_stems: DataFrame, staged_port_costs: DataFrame,
             positions: DataFrame) -> DataFrame:
    """Distinct port keys (name, country, region, virtual) from load,
    discharge and ballast-origin ports of voyages, bunker ports, port-call
    ports and the positions' load and discharge ports, numbered from 1 by
    virtual flag (real first), name, country and region."""
    v = staged_voyages
    sources = [
        _port_rows(v, "load_port", "load_country", "load_region"),
        _port_rows(v, "discharge_port", "discharge_country", "discharge_region",
                   F.upper(strip(F.col("discharge_port"))) == config.STS),
        _port_rows(v, "ballast_origin"),
        _port_rows(staged_stems, "bunker_port"),
        _port_rows(staged_port_costs, "port"),
        _port_rows(positions, "load_port"),
        _port_rows(positions, "disch_port"),
    ]
    keys = sources[0]
    for s in sources[1:]:
        keys = keys.unionByName(s)
    keys = keys.distinct()
    order = [
        "is_virtual_port", "port_name",
        F.coalesce("country", F.lit("")), F.coalesce("region", F.lit("")),
        F.col("country").isNotNull(), F.col("region").isNotNull(),
    ]
    return number_in_order(keys, order, "port_id").select(
        "port_id", "port_name", "country", "region", "is_virtual_port"
    )


def dim_vessel(staged_vessels: DataFrame) -> DataFrame:
    """One row per IMO number, the hull exported last winning."""
    cols = ["vessel_name", "vessel_type", "dwt_mt", "build_year", "flag_state", "scrubber_fitted"]
    return (
        staged_vessels.groupBy("imo_number")
        .agg(F.max_by(F.struct(*cols), "row_no").alias("v"))
        .select("imo_number", *[F.col(f"v.{c}").alias(c) for c in cols])
    )


def _named_dim(staged_voyages: DataFrame, source: str, name: str, key: str) -> DataFrame:
    names = (
        staged_voyages.select(F.col(source).alias(name))
        .filter(F.col(name).isNotNull()).distinct()
    )
    return number_in_order(names, [name], key).select(key, name)


def dim_charterer(staged_voyages: DataFrame) -> DataFrame:
    """Distinct voyage charterers numbered from 1 in code-point order."""
    return _named_dim(staged_voyages, "charterer", "charterer_name", "charterer_id")


def dim_cargo(staged_voyages: DataFrame) -> DataFrame:
    """Distinct voyage cargo grades numbered from 1 in code-point order."""
    return _named_dim(staged_voyages, "cargo_grade", "cargo_grade", "cargo_id")


def ballast_start(load_date: str = "actual_load_date", ballast_days: str = "ballast_days") -> F.Column:
    """Start of the ballast leg: the load date minus the whole days of
    ballast (fraction dropped)."""
    return F.date_sub(F.col(load_date), F.col(ballast_days).cast("int"))


def dim_date(staged_voyages: DataFrame, staged_invoices: DataFrame, staged_stems: DataFrame,
             staged_port_costs: DataFrame, staged_laytime: DataFrame) -> DataFrame:
    """Every distinct date observed in the inputs with its calendar parts."""
    v = staged_voyages.select(F.explode(F.array(
        "cp_date", "laycan_start", "laycan_end", "actual_load_date", "actual_discharge_date",
        ballast_start(),
    )).alias("date_key"))
    i = staged_invoices.select(F.explode(F.array("invoice_date", "payment_date")).alias("date_key"))
    s = staged_stems.select(F.col("stem_date").alias("date_key"))
    p = staged_port_costs.select(F.col("call_date").alias("date_key"))
    lt = staged_laytime.select(F.explode(F.array(
        F.to_date("nor_tendered"), F.to_date("commencement"))).alias("date_key"))
    dates = v.unionByName(i).unionByName(s).unionByName(p).unionByName(lt)
    return (
        dates.filter(F.col("date_key").isNotNull()).distinct()
        .select(
            "date_key",
            F.year("date_key").alias("year"), F.quarter("date_key").alias("quarter"),
            F.month("date_key").alias("month"), F.dayofmonth("date_key").alias("day"),
        )
    )
