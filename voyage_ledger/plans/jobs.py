"""Batch jobs: the cleaning job, the mart build, the quality gates and the
report run.

Outputs are written with Spark's commit protocol, each output replacing the
previous one in full.  The mart is published as a new version folder and
only then named current in a marker file, so readers never see a half-written
mart and a rerun after a stop simply writes the version again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyage_ledger.operators import cleaning, dropped, facts, quality, reports
from voyage_ledger.plans import catalog
from voyage_ledger.session import files_below
from voyage_ledger.sources import broker
from voyage_ledger.sources.exports import write_export_csv, write_export_json
from voyage_ledger.sources.keyed_table import KeyedTable
from voyage_ledger.sources.landing import land_exports


def _counts(spark: SparkSession, key: str, written: dict[str, DataFrame]) -> DataFrame:
    """(key, rows) per written output, counted from what was written."""
    parts = [F.struct(F.lit(name).alias(key), df.select(F.count(F.lit(1))).scalar().alias("rows"))
             for name, df in written.items()]
    return spark.range(1).select(F.inline(F.array(*parts)))


def landed(spark: SparkSession, source_dir: str, fmt: str, out_dir: str) -> str:
    """The landing folder to read: `source_dir` itself, or with `fmt` "csv" a
    new folder below `out_dir` that its exports are landed in."""
    if fmt == "parquet":
        return source_dir
    if fmt == "csv":
        return land_exports(spark, source_dir, f"{out_dir.rstrip('/')}/_landing/{new_version()}")
    raise ValueError(f"unsupported raw format {fmt!r}")


def clean_all(spark: SparkSession, source_dir: str, cleaned_dir: str, fmt: str = "parquet") -> DataFrame:
    """Raw exports, tracker sheets and broker feed to the cleaned layer.

    Writes cleaned voyages, laytime statements with usable amounts, port
    costs and open positions as CSV; vessels, invoices, stems and flat rates
    as read; broker messages as JSON lines; and `_quarantine`, which
    lists every dropped record with the reason.  Returns (output,
    rows) counted from the written files.
    """
    wb = catalog.workbench(spark, landed(spark, source_dir, fmt, cleaned_dir))
    out = cleaned_dir.rstrip("/")
    lay = wb.laytime_with_claims.filter(F.col("amount_usd").isNotNull()).drop(
        "stated_amount_usd", "claimed_usd", "agreed_usd", "claim_status")
    csv_outputs = {
        "voyages": cleaning.clean_voyages(wb.raw["voyages"]),
        "laytime_statements": lay,
        "port_costs": cleaning.clean_ports(wb.raw["port_costs"]),
        "open_positions": wb.backfill_positions,
        "vessels": wb.raw["vessels"],
        "freight_invoices": wb.raw["freight_invoices"],
        "bunker_stems": wb.raw["bunker_stems"],
        "flat_rates": wb.raw["flat_rates"],
    }
    for name, df in csv_outputs.items():
        write_export_csv(df, f"{out}/{name}")
    write_export_json(broker.read_broker_messages(wb.raw["broker_feed"]), f"{out}/broker_messages")
    dropped.dropped_inputs(wb.raw["tracker_rows"], wb.raw["broker_feed"], wb.stage_port_costs, wb.stage_laytime,
                           wb.latest_claim).write.mode("overwrite").parquet(f"{out}/_quarantine")
    written = {name: spark.read.option("header", True).option("escape", '"').option("multiLine", True)
               .csv(f"{out}/{name}") for name in csv_outputs}
    written["broker_messages"] = spark.read.json(f"{out}/broker_messages")
    return _counts(spark, "output", written)


MART_TABLES = ("dim_vessel", "dim_port", "dim_charterer", "dim_cargo", "dim_date", "voyage_legs")
STAGED_TABLES = (
    "stage_vessels", "stage_voyages", "stage_invoices", "stage_port_costs", "stage_bunker_stems",
    "stage_laytime", "stage_flat_rates", "stage_open_positions", "stage_demurrage_claims", "stage_bunker_budget",
)
# Gates on the integrity of the published fact: a failure stops the build
# before the new mart is named current.
FACT_GATES = ("check_leg_shape", "reconcile_freight", "reconcile_bunker", "reconcile_port_canal", "check_constraints")


def quality_report(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The detailed rows of every data-quality check."""
    names = ("check_not_blank", "check_missing_budget", "check_row_counts", "check_one_per_voyage",
             "check_leg_shape", "reconcile_freight", "reconcile_bunker", "reconcile_port_canal",
             "check_constraints", "check_references")
    return {n: getattr(catalog, n)(spark, source_dir) for n in names}


def summarize_checks(spark: SparkSession, details: dict[str, DataFrame]) -> DataFrame:
    """(check_name, violations, passed): rows with passed false for verdict
    checks, listed rows for offender lists."""
    parts = []
    for name, df in details.items():
        cond = ~F.col("passed") if "passed" in df.columns else F.lit(True)
        v = F.coalesce(df.select(F.count_if(cond)).scalar(), F.lit(0)).cast("long")
        parts.append(F.struct(F.lit(name).alias("check_name"), v.alias("violations"), (v == 0).alias("passed")))
    return spark.range(1).select(F.inline(F.array(*parts)))


def quality_gates(spark: SparkSession, source_dir: str, report_dir: str | None = None) -> DataFrame:
    """Run every check; write the detailed rows when `report_dir` is given
    and return the pass or fail summary per check."""
    details = quality_report(spark, source_dir)
    if report_dir:
        for name, df in details.items():
            df.write.mode("overwrite").parquet(f"{report_dir.rstrip('/')}/{name}")
        details = {n: spark.read.parquet(f"{report_dir.rstrip('/')}/{n}") for n in details}
    return summarize_checks(spark, details)


def _published(spark: SparkSession, mart_dir: str) -> list[tuple[int, str]]:
    """(number, version) of every publication so far."""
    marker = f"{mart_dir.rstrip('/')}/_current"
    if not files_below(spark, marker):
        return []
    return [(int(n), version) for n, _, version in (r[0].partition(" ") for r in spark.read.text(marker).collect())]


def current_version(spark: SparkSession, mart_dir: str) -> str | None:
    """The version published last, if any.  A marker that exists but can't be
    read is an error, never an empty mart."""
    return max(_published(spark, mart_dir), default=(0, None))[1]


def new_version() -> str:
    """A name that no earlier version has."""
    return f"v{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"


def read_mart(spark: SparkSession, mart_dir: str, table: str, version: str | None = None) -> DataFrame:
    """A table of the current version, or of an earlier `version`."""
    root, version = mart_dir.rstrip("/"), version or current_version(spark, mart_dir)
    if version is None:
        raise FileNotFoundError(f"no published mart in {mart_dir}")
    if table == "voyage_legs" and (merged := merged_legs(spark, root, version)):
        return legs_table(spark, root).read(merged)
    return spark.read.parquet(f"{root}/{version}/{table}")


def legs_table(spark: SparkSession, mart_dir: str) -> KeyedTable:
    """The leg fact that later batches are merged into."""
    return KeyedTable(spark, f"{mart_dir.rstrip('/')}/merged_legs", facts.LEG_SCHEMA, ["voyage_id"], buckets=32)


def merged_legs(spark: SparkSession, mart_dir: str, version: str) -> int | None:
    """The manifest of the leg fact that a merged version has; None if the
    version was built in full."""
    where = f"{mart_dir.rstrip('/')}/{version}/merged_legs"
    return spark.read.parquet(where).first()[0] if files_below(spark, where) else None


def publish(spark: SparkSession, mart_dir: str, version: str) -> None:
    """Name `version` current.  The marker only ever gains a small file, which
    appears whole or not at all, so a stop leaves the version before current."""
    number = max(_published(spark, mart_dir), default=(0, ""))[0] + 1
    spark.createDataFrame([(f"{number} {version}",)], "value string").coalesce(1).write.mode("append").text(
        f"{mart_dir.rstrip('/')}/_current")


def build_mart(spark: SparkSession, source_dir: str, mart_dir: str, fmt: str = "parquet",
               strict: bool = True, version: str | None = None) -> DataFrame:
    """Clean, stage, check, build the dimensions and the leg fact, reconcile
    and publish.  Returns (table_name, rows) of the published mart tables.

    Unsound voyages are left out of the fact and written with their reasons
    to `_quarantine`; every check's rows go to `checks`.  With `strict`, a
    failed fact gate stops the build before the new version is published.
    """
    root = mart_dir.rstrip("/")
    version = version or new_version()
    vdir = f"{root}/{version}"
    if files_below(spark, vdir):
        raise FileExistsError(f"{vdir} holds an earlier version")
    source_dir = landed(spark, source_dir, fmt, vdir)
    clean_all(spark, source_dir, f"{vdir}/cleaned")
    wb = catalog.workbench(spark, source_dir)
    for name in STAGED_TABLES:
        getattr(wb, name).write.mode("overwrite").parquet(f"{vdir}/staging/{name}")
    broker.read_broker_messages(wb.raw["broker_feed"]).write.mode("overwrite").parquet(
        f"{vdir}/staging/read_broker_messages")
    summary = quality_gates(spark, source_dir, f"{vdir}/checks")
    failed = [r.check_name for r in summary.filter(~F.col("passed")).collect() if r.check_name in FACT_GATES]
    facts.unsound_voyages(wb.voyage_base).write.mode("overwrite").parquet(f"{vdir}/_quarantine/voyages")
    if strict and failed:
        raise RuntimeError(f"mart not published; failed gates: {', '.join(failed)}")
    for name in MART_TABLES:
        getattr(wb, name).write.mode("overwrite").parquet(f"{vdir}/{name}")
    publish(spark, root, version)
    return _counts(spark, "table_name", {n: read_mart(spark, root, n) for n in MART_TABLES})


REPORTS = ("tce_trend", "vessel_pnl", "tce_by_cargo", "top_routes", "demurrage_exposure", "bunker_by_scrubber",
           "market_context")


def voyage_reports(spark: SparkSession, source_dir: str, out_dir: str,
                   sel: reports.Selection = reports.Selection()) -> DataFrame:
    """One voyage selection, written once, feeding the seven reports; each
    report is written under `out_dir`.  Returns (report, rows)."""
    root = out_dir.rstrip("/")
    selected = reports.filter_voyages(catalog.workbench(spark, source_dir).voyage_star_full, sel)
    selected.write.mode("overwrite").parquet(f"{root}/selection")
    selected = spark.read.parquet(f"{root}/selection")
    built = {
        "tce_trend": reports.tce_trend(selected, sel), "vessel_pnl": reports.vessel_pnl(selected),
        "tce_by_cargo": reports.tce_by_cargo(selected), "top_routes": reports.top_routes(selected),
        "demurrage_exposure": reports.demurrage_exposure(selected),
        "bunker_by_scrubber": reports.bunker_by_scrubber(selected), "market_context": reports.market_context(selected),
    }
    for name, df in built.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
    return _counts(spark, "report", {n: spark.read.parquet(f"{root}/{n}") for n in built})
