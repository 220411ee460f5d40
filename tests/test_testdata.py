"""Laws and plan shapes on the shipped sf0.001 tables."""

import os

import pytest
from pyspark.sql import functions as F

from voyage_ledger.operators import quality, reports
from voyage_ledger.plans import catalog


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_leg_laws(spark, sf):
    wb = catalog.workbench(spark, sf)
    legs = wb.voyage_legs
    assert legs.count() == 2 * wb.enrich_voyages.count()
    per = legs.groupBy(F.regexp_replace("voyage_id", "-(L|B)$", "").alias("v")).agg(
        F.count_if(F.col("demurrage_cost_usd").isNotNull()).alias("dem_legs"))
    assert per.filter(F.col("dem_legs") != 1).count() == 0
    assert quality.reconcile_freight(legs, wb.stage_invoices).count() == 0
    assert quality.reconcile_bunker(legs, wb.stage_bunker_stems).count() == 0
    assert all(r.passed for r in catalog.reconcile_port_canal(spark, sf).collect())


def test_voyage_tce_is_day_weighted_leg_tce(spark, sf):
    wb = catalog.workbench(spark, sf)
    legs = wb.voyage_legs.withColumn("v", F.regexp_replace("voyage_id", "-(L|B)$", ""))
    # A zero-day leg has no TCE but its costs still count, so the law holds
    # for voyages whose legs all have days.
    w = legs.groupBy("v").agg((F.sum(F.col("tce") * F.col("leg_days")) / F.sum("leg_days")).alias("wt"),
                              F.min("leg_days").alias("min_days")).filter(F.col("min_days") > 0)
    j = w.join(wb.voyage_pnl, w.v == wb.voyage_pnl.voyage_id)
    assert j.count() > 0
    assert j.filter(F.abs(F.col("wt") - F.col("tce_usd")) > 1e-6 * F.abs("tce_usd") + 1e-6).count() == 0


def test_vessel_pnl_columns_sum_to_net(spark, sf):
    sel = reports.filter_voyages(catalog.workbench(spark, sf).voyage_star_full)
    net = {r.vessel_name: r.n for r in sel.groupBy("vessel_name").agg(F.sum("net_voyage_result_usd").alias("n")).collect()}
    for r in reports.vessel_pnl(sel).collect():
        assert r.gross_freight_usd + r.demurrage_outcome_usd + r.other_costs_usd == pytest.approx(net[r.vessel_name])


def test_results_do_not_depend_on_partitioning(spark, sf):
    a = catalog.top_routes(spark, sf).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        from voyage_ledger.plans.workbench import Workbench
        from voyage_ledger.operators import reports as r

        b = r.top_routes(r.filter_voyages(Workbench(spark, sf).voyage_star_full)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert [(x.route, x.voyage_count) for x in a] == [(x.route, x.voyage_count) for x in b]
    assert [x.total_net_usd for x in a] == pytest.approx([x.total_net_usd for x in b])


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, sf):
    wb = catalog.workbench(spark, sf)
    for df in (wb.voyage_legs, catalog.link_positions(spark, sf), catalog.score_candidates(spark, sf),
               catalog.voyage_completeness(spark, sf), catalog.top_routes(spark, sf)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_prune_columns(spark, sf):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(catalog.fx_exposure(spark, sf))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "port_call_id" not in read_schema and "currency" in read_schema


def test_every_query_runs(spark, sf):
    skip = {"workbench", "clean_all", "build_mart", "quality_gates", "voyage_reports", "broker_feed_stream", "port_costs_stream",
            "claims_stream_latest", "dispute_risk_model", "tce_estimate_model"}
    import inspect

    names = [n for n, f in inspect.getmembers(catalog, inspect.isfunction)
             if list(inspect.signature(f).parameters) == ["spark", "source_dir"] and not n.startswith("_")]
    assert len(names) > 80
    for n in names:
        if n not in skip:
            getattr(catalog, n)(spark, sf).limit(1).collect()
