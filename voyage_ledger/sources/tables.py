"""Raw input tables and their declared all-text schemas.

Raw exports are read with a declared schema, never an inferred one: every
value arrives as text exactly as exported and typing happens in staging,
where a bad cell becomes NULL instead of failing the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()


def _text(*names: str, longs: tuple[str, ...] = ()) -> T.StructType:
    fields = [T.StructField(n, _L if n in longs else _S, True) for n in names]
    return T.StructType(fields)


RAW_SCHEMAS: dict[str, T.StructType] = {
    "vessels": _text(
        "imo_number", "vessel_name", "vessel_type", "dwt_mt", "build_year", "flag_state",
        "scrubber_fitted", "row_no", longs=("row_no",),
    ),
    "voyages": _text(
        "voyage_id", "imo_number", "vessel_name", "vessel_type", "cp_date", "laycan_start",
        "laycan_end", "actual_load_date", "actual_discharge_date", "load_port", "load_country",
        "load_region", "discharge_port", "discharge_country", "discharge_region", "cargo_grade",
        "cargo_qty_mt", "charterer", "sts_transfer", "ballast_origin", "laden_days",
        "ballast_days", "row_no", longs=("row_no",),
    ),
    "freight_invoices": _text(
        "invoice_id", "voyage_id", "imo_number", "charterer", "worldscale_points",
        "flat_rate_usd_per_mt", "cargo_qty_mt", "overage_qty_mt", "gross_freight_usd",
        "currency", "invoice_date", "payment_status", "payment_date",
    ),
    "port_costs": _text(
        "port_call_id", "voyage_id", "port", "port_type", "call_date", "agency_fee", "pilotage",
        "towage", "port_dues", "mooring", "canal_transit", "currency",
    ),
    "bunker_stems": _text(
        "stem_id", "voyage_id", "imo_number", "bunker_port", "stem_date", "grade", "quantity_mt",
        "price_usd_per_mt", "total_cost_usd", "supplier", "sts_stem",
    ),
    "laytime_statements": _text(
        "laytime_id", "voyage_id", "imo_number", "charterer", "nor_tendered", "commencement",
        "allowed_hours", "used_hours", "net_hours", "statement_type", "demurrage_rate_usd_day",
        "amount_usd", "disputed", "counterparty",
    ),
    "flat_rates": _text("load_port", "discharge_port", "month", "flat_rate_usd_per_mt"),
    "broker_feed": _text("feed_file", "line_no", "line", longs=("line_no",)),
    "tracker_rows": T.StructType([
        T.StructField("workbook", _S, True),
        T.StructField("sheet", _S, True),
        T.StructField("row_no", _L, True),
        T.StructField("cells", T.ArrayType(_S, True), True),
    ]),
}

RAW_TABLE_NAMES = tuple(RAW_SCHEMAS)


def read_raw_table(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table `<source_dir>/<name>.<fmt>` with its declared schema.

    Parquet is the landing format; `csv` reads header CSV exports written by
    the ERP (see `voyage_ledger.sources.exports.read_export_csv`).

    The size of compressed files says little about the size of their rows, so
    a join never sends these tables whole to every task on that estimate: it
    shuffles them unless the other side is marked for broadcast.
    """
    schema = RAW_SCHEMAS[name]
    path = f"{source_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path).hint("merge")
    if fmt == "csv":
        from voyage_ledger.sources.exports import read_export_csv

        return read_export_csv(spark, path, schema).hint("merge")
    raise ValueError(f"unsupported raw format {fmt!r}")


class RawTables:
    """Lazily opened raw tables of one landing folder."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet",
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_raw_table(self.spark, self.source_dir, name, self.fmt)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self[name]
        raise AttributeError(name)
