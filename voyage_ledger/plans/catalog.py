"""Named queries over one landing folder.

Each function takes a Spark session and the folder holding the raw tables
and returns a lazy DataFrame with the query's columns.  They share one
`Workbench` per session and folder for as long as the folder's files stay as
they are; once a file has changed, the next query starts from the new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyage_ledger import config
from voyage_ledger.operators import (
    accruals,
    analytics,
    assignment,
    cleaning,
    dropped,
    facts,
    linkage,
    mentions,
    names,
    ports,
    profile,
    purchases,
    quality,
    reports,
)
from voyage_ledger.plans.workbench import Workbench
from voyage_ledger.session import files_below
from voyage_ledger.sources import broker, sheets
from voyage_ledger.sources.tables import RAW_TABLE_NAMES

_BENCHES: dict[tuple[str, str], tuple[list, Workbench]] = {}


def workbench(spark: SparkSession, source_dir: str) -> Workbench:
    key = (spark.sparkContext.applicationId, source_dir)
    root = source_dir.rstrip("/")
    files = [f for name in RAW_TABLE_NAMES for f in files_below(spark, f"{root}/{name}.parquet")]
    if key not in _BENCHES or _BENCHES[key][0] != files:
        _BENCHES[key] = files, Workbench(spark, source_dir)
    return _BENCHES[key][1]


def _wb(spark: SparkSession, source_dir: str) -> Workbench:
    return workbench(spark, source_dir)


# -- staging -----------------------------------------------------------------

def stage_vessels(spark, source_dir):
    return _wb(spark, source_dir).stage_vessels


def stage_voyages(spark, source_dir):
    return _wb(spark, source_dir).stage_voyages


def stage_invoices(spark, source_dir):
    return _wb(spark, source_dir).stage_invoices


def stage_port_costs(spark, source_dir):
    return _wb(spark, source_dir).stage_port_costs


def stage_bunker_stems(spark, source_dir):
    return _wb(spark, source_dir).stage_bunker_stems


def stage_laytime(spark, source_dir):
    return _wb(spark, source_dir).stage_laytime


def stage_flat_rates(spark, source_dir):
    return _wb(spark, source_dir).stage_flat_rates


def stage_open_positions(spark, source_dir):
    return _wb(spark, source_dir).stage_open_positions


def stage_demurrage_claims(spark, source_dir):
    return _wb(spark, source_dir).stage_demurrage_claims


def stage_bunker_budget(spark, source_dir):
    return _wb(spark, source_dir).stage_bunker_budget


def read_broker_messages(spark, source_dir):
    return broker.read_broker_messages(_wb(spark, source_dir).raw["broker_feed"])


def extract_sheet_table(spark, source_dir):
    labels = list(config.OPEN_POSITIONS_LABELS)
    return sheets.extract_sheet_table(_wb(spark, source_dir).raw["tracker_rows"], config.OPEN_POSITIONS_SHEET,
                                      config.OPEN_POSITIONS_MARKERS, labels)


# -- cleaning and linkage ----------------------------------------------------

def clean_voyages(spark, source_dir):
    return cleaning.clean_voyages(_wb(spark, source_dir).raw["voyages"])


def clean_ports(spark, source_dir):
    return cleaning.clean_ports(_wb(spark, source_dir).raw["port_costs"])


def normalize_vessel_names(spark, source_dir):
    return cleaning.normalize_vessel_names(_wb(spark, source_dir).stage_open_positions)


def convert_to_usd(spark, source_dir):
    return _wb(spark, source_dir).convert_to_usd


def latest_claim(spark, source_dir):
    return _wb(spark, source_dir).latest_claim


def impute_laytime(spark, source_dir):
    return _wb(spark, source_dir).impute_laytime


def attach_imo(spark, source_dir):
    return _wb(spark, source_dir).attach_imo.select("workbook", "row_no", "vessel", "imo_number")


def score_candidates(spark, source_dir):
    wb = _wb(spark, source_dir)
    return linkage.score_candidates(wb.attach_imo, wb.stage_voyages)


def link_positions(spark, source_dir):
    return _wb(spark, source_dir).link_positions.select("workbook", "row_no", "top_score", "voy_ref")


def backfill_positions(spark, source_dir):
    return _wb(spark, source_dir).backfill_positions


def estimated_tce(spark, source_dir):
    return _wb(spark, source_dir).estimated_tce


# -- dimensions and facts ----------------------------------------------------

def resolve_port_keys(spark, source_dir):
    return _wb(spark, source_dir).resolve_port_keys


def enrich_voyages(spark, source_dir):
    return _wb(spark, source_dir).enrich_voyages


def bunker_per_voyage(spark, source_dir):
    return _wb(spark, source_dir).bunker_per_voyage


def port_costs_per_voyage(spark, source_dir):
    return _wb(spark, source_dir).port_costs_per_voyage


def dim_port(spark, source_dir):
    return _wb(spark, source_dir).dim_port


def dim_vessel(spark, source_dir):
    return _wb(spark, source_dir).dim_vessel


def dim_charterer(spark, source_dir):
    return _wb(spark, source_dir).dim_charterer


def dim_cargo(spark, source_dir):
    return _wb(spark, source_dir).dim_cargo


def dim_date(spark, source_dir):
    return _wb(spark, source_dir).dim_date


def split_legs(spark, source_dir):
    return _wb(spark, source_dir).split_legs


def voyage_legs(spark, source_dir):
    return _wb(spark, source_dir).voyage_legs


def voyage_pnl(spark, source_dir):
    return _wb(spark, source_dir).voyage_pnl


def voyage_star(spark, source_dir):
    return _wb(spark, source_dir).voyage_star


# -- report selection and reports --------------------------------------------

def _selected(spark, source_dir, sel: reports.Selection = reports.Selection()) -> DataFrame:
    return reports.filter_voyages(_wb(spark, source_dir).voyage_star_full, sel)


def filter_voyages(spark, source_dir):
    from voyage_ledger.operators.facts import STAR_COLUMNS

    return _selected(spark, source_dir).select(*STAR_COLUMNS)


def demurrage_per_voyage(spark, source_dir):
    return reports.demurrage_per_voyage(_selected(spark, source_dir))


def bunker_from_legs(spark, source_dir):
    return reports.bunker_from_legs(_selected(spark, source_dir))


def filter_options(spark, source_dir):
    wb = _wb(spark, source_dir)
    return reports.filter_options(wb.dim_vessel, wb.dim_cargo, wb.dim_charterer, wb.dim_port)


def tce_trend(spark, source_dir):
    return reports.tce_trend(_selected(spark, source_dir), reports.Selection())


def vessel_pnl(spark, source_dir):
    return reports.vessel_pnl(_selected(spark, source_dir))


def tce_by_cargo(spark, source_dir):
    return reports.tce_by_cargo(_selected(spark, source_dir))


def top_routes(spark, source_dir):
    return reports.top_routes(_selected(spark, source_dir))


def demurrage_exposure(spark, source_dir):
    return reports.demurrage_exposure(_selected(spark, source_dir))


def bunker_by_scrubber(spark, source_dir):
    return reports.bunker_by_scrubber(_selected(spark, source_dir))


def market_context(spark, source_dir):
    return reports.market_context(_selected(spark, source_dir))


# -- data quality ------------------------------------------------------------

def check_not_blank(spark, source_dir):
    wb = _wb(spark, source_dir)
    return quality.check_not_blank(cleaning.clean_voyages(wb.raw["voyages"]), cleaning.clean_ports(wb.raw["port_costs"]),
                                   wb.stage_laytime, wb.impute_laytime)


def check_missing_budget(spark, source_dir):
    return quality.check_missing_budget(_wb(spark, source_dir).backfill_positions)


def row_count_tables(wb: Workbench) -> dict[str, DataFrame]:
    return {
        "flat_rates": wb.stage_flat_rates,
        "broker_messages": broker.read_broker_messages(wb.raw["broker_feed"]),
        "vessels": wb.stage_vessels,
        "demurrage_claims": wb.stage_demurrage_claims,
        "bunker_budget": wb.stage_bunker_budget,
        "dim_port": wb.dim_port,
        "dim_charterer": wb.dim_charterer,
        "dim_cargo": wb.dim_cargo,
        "dim_date": wb.dim_date,
    }


def check_row_counts(spark, source_dir):
    return quality.check_row_counts(row_count_tables(_wb(spark, source_dir)))


def check_one_per_voyage(spark, source_dir):
    wb = _wb(spark, source_dir)
    return quality.check_one_per_voyage(wb.stage_invoices, wb.stage_laytime)


def check_leg_shape(spark, source_dir):
    wb = _wb(spark, source_dir)
    return quality.check_leg_shape(wb.voyage_legs, wb.enrich_voyages)


def reconcile_freight(spark, source_dir):
    wb = _wb(spark, source_dir)
    return quality.reconcile_freight(wb.voyage_legs, wb.stage_invoices)


def reconcile_bunker(spark, source_dir):
    wb = _wb(spark, source_dir)
    return quality.reconcile_bunker(wb.voyage_legs, wb.stage_bunker_stems)


def reconcile_port_canal(spark, source_dir):
    wb = _wb(spark, source_dir)
    return quality.reconcile_port_canal(wb.voyage_legs, wb.usd_port_lines, wb.enrich_voyages)


def mart_tables(wb: Workbench) -> dict[str, DataFrame]:
    return {
        "dim_vessel": wb.dim_vessel, "dim_port": wb.dim_port, "dim_charterer": wb.dim_charterer,
        "dim_cargo": wb.dim_cargo, "dim_date": wb.dim_date, "voyage_legs": wb.voyage_legs,
    }


def check_constraints(spark, source_dir):
    return quality.check_constraints(mart_tables(_wb(spark, source_dir)))


def check_references(spark, source_dir):
    wb = _wb(spark, source_dir)
    return quality.check_references(
        wb.stage_voyages, wb.stage_invoices, wb.stage_laytime,
        linkage.statements_without_amount(wb.stage_laytime, wb.latest_claim),
        cleaning.unknown_currency_lines(wb.stage_port_costs), wb.stage_bunker_stems, wb.stage_port_costs,
    )


def unsound_voyages(spark, source_dir):
    return facts.unsound_voyages(_wb(spark, source_dir).voyage_base)


def dropped_inputs(spark, source_dir):
    wb = _wb(spark, source_dir)
    return dropped.dropped_inputs(wb.raw["tracker_rows"], wb.raw["broker_feed"], wb.stage_port_costs, wb.stage_laytime,
                                  wb.latest_claim)


def fact_warnings(spark, source_dir):
    wb = _wb(spark, source_dir)
    return quality.fact_warnings(wb.voyage_legs, wb.enrich_voyages, wb.stage_voyages, wb.dim_vessel)


def check_metric(spark, source_dir):
    """Example metric: mean voyage TCE of the default selection is positive."""
    sel = _selected(spark, source_dir)
    return quality.check_metric(spark, "mean_tce_positive", sel.select(F.avg("tce_usd") > 0))


# -- analytics ---------------------------------------------------------------

def voyage_completeness(spark, source_dir):
    wb = _wb(spark, source_dir)
    return analytics.voyage_completeness(wb.stage_voyages, wb.stage_invoices, wb.stage_laytime, wb.stage_bunker_stems,
                                         wb.stage_port_costs, wb.backfill_positions, wb.stage_demurrage_claims,
                                         wb.enrich_voyages)


def demurrage_vs_claims(spark, source_dir):
    wb = _wb(spark, source_dir)
    return analytics.demurrage_vs_claims(wb.stage_laytime, wb.latest_claim)


def audit_sample(spark, source_dir):
    return analytics.audit_sample(_wb(spark, source_dir).voyage_star)


def route_network_components(spark, source_dir):
    return analytics.route_network_components(_wb(spark, source_dir).voyage_legs)


def vessel_identity_groups(spark, source_dir):
    wb = _wb(spark, source_dir)
    return analytics.vessel_identity_groups(wb.stage_open_positions, wb.attach_imo, wb.stage_voyages, wb.stage_vessels)


def vessel_idle_gaps(spark, source_dir):
    return analytics.vessel_idle_gaps(_wb(spark, source_dir).stage_voyages)


def ballast_origin_check(spark, source_dir):
    return analytics.ballast_origin_check(_wb(spark, source_dir).stage_voyages)


def rolling_tce_vessel(spark, source_dir):
    return analytics.rolling_tce_vessel(_wb(spark, source_dir).voyage_pnl)


def est_vs_actual_tce(spark, source_dir):
    wb = _wb(spark, source_dir)
    return analytics.est_vs_actual_tce(wb.estimated_tce, wb.voyage_pnl)


def flat_rate_check(spark, source_dir):
    wb = _wb(spark, source_dir)
    return analytics.flat_rate_check(wb.stage_invoices, wb.stage_voyages, wb.stage_flat_rates)


def freight_arithmetic_check(spark, source_dir):
    return analytics.freight_arithmetic_check(_wb(spark, source_dir).stage_invoices)


def laycan_compliance(spark, source_dir):
    return analytics.laycan_compliance(_wb(spark, source_dir).stage_voyages)


def invoice_aging(spark, source_dir):
    return analytics.invoice_aging(_wb(spark, source_dir).stage_invoices)


def claims_aging(spark, source_dir):
    return analytics.claims_aging(_wb(spark, source_dir).stage_demurrage_claims)


def bunker_budget_variance(spark, source_dir):
    wb = _wb(spark, source_dir)
    return analytics.bunker_budget_variance(wb.stage_bunker_budget, wb.bunker_per_voyage)


def bunker_price_by_port_month(spark, source_dir):
    return analytics.bunker_price_by_port_month(_wb(spark, source_dir).stage_bunker_stems)


def port_cost_benchmark(spark, source_dir):
    return analytics.port_cost_benchmark(_wb(spark, source_dir).usd_port_lines)


def port_cost_quantiles(spark, source_dir):
    return analytics.port_cost_quantiles(_wb(spark, source_dir).usd_port_lines)


def tce_quantiles_by_route(spark, source_dir):
    return analytics.tce_quantiles_by_route(_wb(spark, source_dir).voyage_star)


def approx_distinct_vessels_per_port(spark, source_dir):
    wb = _wb(spark, source_dir)
    return analytics.approx_distinct_vessels_per_port(wb.stage_port_costs, wb.stage_voyages)


def top_ports_by_calls(spark, source_dir):
    return analytics.top_ports_by_calls(_wb(spark, source_dir).stage_port_costs)


def fx_exposure(spark, source_dir):
    return analytics.fx_exposure(_wb(spark, source_dir).stage_port_costs)


def broker_daily_volume(spark, source_dir):
    return analytics.broker_daily_volume(read_broker_messages(spark, source_dir))


def pnl_rollup(spark, source_dir):
    return analytics.pnl_rollup(_wb(spark, source_dir).voyage_pnl_full)


def charterer_scorecard(spark, source_dir):
    wb = _wb(spark, source_dir)
    return analytics.charterer_scorecard(wb.voyage_star_full, wb.stage_invoices)


def vessel_utilization(spark, source_dir):
    wb = _wb(spark, source_dir)
    return analytics.vessel_utilization(wb.voyage_legs, wb.stage_voyages)


def broker_mentions(spark, source_dir):
    wb = _wb(spark, source_dir)
    return mentions.broker_mentions(read_broker_messages(spark, source_dir), wb.stage_voyages, wb.stage_vessels)


def voyage_file(spark, source_dir):
    wb = _wb(spark, source_dir)
    records = {"voyages": wb.stage_voyages, "invoices": wb.stage_invoices, "laytime": wb.stage_laytime,
               "stems": wb.stage_bunker_stems, "port_costs": wb.stage_port_costs}
    return mentions.voyage_file(records, read_broker_messages(spark, source_dir), broker_mentions(spark, source_dir))


def monthly_accruals(spark, source_dir):
    return accruals.monthly_accruals(_wb(spark, source_dir).voyage_legs)


def port_congestion(spark, source_dir):
    wb = _wb(spark, source_dir)
    return ports.port_congestion(ports.port_stays(wb.stage_laytime, wb.stage_voyages))


def bunker_price_moves(spark, source_dir):
    return purchases.bunker_price_moves(_wb(spark, source_dir).stage_bunker_stems)


def revenue_leakage(spark, source_dir):
    wb = _wb(spark, source_dir)
    return purchases.revenue_leakage(wb.stage_voyages, wb.stage_invoices, freight_arithmetic_check(spark, source_dir),
                                     wb.latest_claim)


def misspelt_names(spark, source_dir):
    wb = _wb(spark, source_dir)
    return names.misspelt_names(names.names_in_use({
        "port": [(wb.stage_voyages, "load_port"), (wb.stage_voyages, "discharge_port"), (wb.stage_voyages, "ballast_origin"),
                 (wb.stage_bunker_stems, "bunker_port"), (wb.stage_port_costs, "port"),
                 (wb.stage_open_positions, "load_port"), (wb.stage_open_positions, "disch_port")],
        "charterer": [(wb.stage_voyages, "charterer"), (wb.stage_invoices, "charterer"), (wb.stage_laytime, "charterer"),
                      (wb.stage_open_positions, "charterer")],
    }))


def assign_positions(spark, source_dir):
    return assignment.assign_positions(score_candidates(spark, source_dir), _wb(spark, source_dir).stage_open_positions)


def profile_inputs(spark, source_dir):
    raw = _wb(spark, source_dir).raw
    return profile.profile_inputs({name: raw[name] for name in (
        "voyages", "freight_invoices", "laytime_statements", "port_costs", "bunker_stems", "vessels", "flat_rates")})


# -- jobs ----------------------------------------------------------------------

def _job_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    import hashlib

    from voyage_ledger.session import work_dir

    return work_dir(spark, f"{job}/{hashlib.sha1(source_dir.encode()).hexdigest()[:12]}")


def clean_all(spark, source_dir):
    from voyage_ledger.plans import jobs

    return jobs.clean_all(spark, source_dir, _job_dir(spark, "cleaned", source_dir))


def build_mart(spark, source_dir):
    from voyage_ledger.plans import jobs

    return jobs.build_mart(spark, source_dir, _job_dir(spark, "mart", source_dir))


def quality_gates(spark, source_dir):
    from voyage_ledger.plans import jobs

    return jobs.quality_gates(spark, source_dir, _job_dir(spark, "checks", source_dir))


def voyage_reports(spark, source_dir):
    from voyage_ledger.plans import jobs

    return jobs.voyage_reports(spark, source_dir, _job_dir(spark, "reports", source_dir))


def mart_changes(spark, source_dir):
    from voyage_ledger.plans import restatement

    return restatement.mart_changes(spark, _wb(spark, source_dir), _job_dir(spark, "restatement", source_dir))


# -- streaming -----------------------------------------------------------------

def broker_feed_stream(spark, source_dir):
    from voyage_ledger.streaming.broker_feed import broker_feed_stream as run
    from voyage_ledger.streaming.common import table_source

    path, glob = table_source(source_dir, "broker_feed")
    return run(spark, path, _job_dir(spark, "broker-stream", source_dir), glob=glob)


def port_costs_stream(spark, source_dir):
    from voyage_ledger.streaming.common import table_source
    from voyage_ledger.streaming.port_costs import port_costs_stream as run

    path, glob = table_source(source_dir, "port_costs")
    return run(spark, path, _job_dir(spark, "port-cost-stream", source_dir), glob=glob)


def claims_stream_latest(spark, source_dir):
    from voyage_ledger.streaming.claims import claims_stream_latest as run
    from voyage_ledger.streaming.common import table_source

    path, glob = table_source(source_dir, "tracker_rows")
    return run(spark, path, _job_dir(spark, "claims-stream", source_dir), glob=glob)


def live_voyage_results(spark, source_dir):
    from voyage_ledger.streaming import voyage_results
    from voyage_ledger.streaming.common import table_source

    wb = _wb(spark, source_dir)
    sources = {name: table_source(source_dir, name) for name in voyage_results.SOURCES}
    return voyage_results.live_voyage_results(
        spark, sources, wb.latest_claim, wb.dim_vessel, _job_dir(spark, "live-results", source_dir),
    ).select("voyage_id", "imo_number", "cp_date", "gross_freight_revenue_usd", "total_voyage_cost_usd",
             "net_voyage_result_usd", "tce_usd")


def broker_conversations(spark, source_dir):
    from voyage_ledger.streaming.common import table_source
    from voyage_ledger.streaming.conversations import broker_conversations as run

    path, glob = table_source(source_dir, "broker_feed")
    return run(spark, path, _job_dir(spark, "conversations", source_dir), glob=glob)


# -- models --------------------------------------------------------------------

def dispute_risk_model(spark, source_dir):
    from voyage_ledger.operators import models

    wb = _wb(spark, source_dir)
    return models.dispute_risk_model(wb.stage_laytime, wb.stage_voyages)


def tce_estimate_model(spark, source_dir):
    from voyage_ledger.operators import models

    wb = _wb(spark, source_dir)
    return models.tce_estimate_model(wb.stage_voyages, wb.stage_invoices, wb.voyage_pnl)
