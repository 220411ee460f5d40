"""Queries whose results are approximate, random or learned, checked against
the bounds they promise with brute force on the shipped tables."""

import math
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from voyage_ledger.operators import models
from voyage_ledger.operators.analytics import audit_sample
from voyage_ledger.plans import catalog


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and any(abs(r - target) <= 0.01 * n + 1e-9 for r in ranks)


def test_port_fee_quantiles(spark, sf):
    wb = catalog.workbench(spark, sf)
    groups = {}
    for r in wb.usd_port_lines.select("port", "port_type", "fees_usd").collect():
        groups.setdefault((r.port, r.port_type), []).append(r.fees_usd)
    for r in catalog.port_cost_quantiles(spark, sf).collect():
        vals = groups[(r.port, r.port_type)]
        assert r.lines == len(vals)
        assert _rank_ok(vals, 0.5, r.p50_fees_usd) and _rank_ok(vals, 0.9, r.p90_fees_usd)


def test_route_tce_quartiles(spark, sf):
    star = catalog.voyage_star(spark, sf).filter(F.col("tce_usd").isNotNull())
    groups = {}
    for r in star.select(F.concat("load_port", F.lit(" to "), "discharge_port").alias("route"), "tce_usd").collect():
        groups.setdefault(r.route, []).append(r.tce_usd)
    rows = catalog.tce_quantiles_by_route(spark, sf).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[r.route]
        assert r.voyages == len(vals)
        assert all(_rank_ok(vals, q, v) for q, v in ((0.25, r.p25_tce), (0.5, r.p50_tce), (0.75, r.p75_tce)))


def test_distinct_vessels_per_port(spark, sf):
    wb = catalog.workbench(spark, sf)
    exact = {r.port: (r.calls, r.vessels) for r in
             wb.stage_port_costs.join(wb.stage_voyages.select("voyage_id", "imo_number"), "voyage_id")
             .groupBy("port").agg(F.count(F.lit(1)).alias("calls"), F.count_distinct("imo_number").alias("vessels"))
             .collect()}
    got = {r.port: (r.calls, r.vessels) for r in catalog.approx_distinct_vessels_per_port(spark, sf).collect()}
    assert set(got) == set(exact)
    for port, (calls, vessels) in got.items():
        e_calls, e_vessels = exact[port]
        assert calls == e_calls
        assert vessels == e_vessels if e_vessels < 20 else abs(vessels - e_vessels) <= 0.05 * e_vessels


def test_audit_sample_sizes_and_values(spark, sf):
    star = catalog.voyage_star(spark, sf)
    sizes = {r.charterer_name: r.n for r in star.groupBy("charterer_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    net = {r.voyage_id: r.net_voyage_result_usd for r in star.collect()}
    first = audit_sample(star, k=3, seed=11).collect()
    again = audit_sample(star, k=3, seed=11).collect()
    other = audit_sample(star, k=3, seed=12).collect()
    got = {}
    for r in first:
        got[r.charterer_name] = got.get(r.charterer_name, 0) + 1
        assert r.net_voyage_result_usd == net[r.voyage_id]
    assert got == {c: min(3, n) for c, n in sizes.items()}
    assert sorted(r.voyage_id for r in first) == sorted(r.voyage_id for r in again)
    assert sorted(r.voyage_id for r in first) != sorted(r.voyage_id for r in other)
    assert len({r.voyage_id for r in first}) == len(first)


def test_dispute_model_quality(spark, sf):
    wb = catalog.workbench(spark, sf)
    p = catalog.dispute_risk_model(spark, sf)
    assert p.filter((F.col("dispute_probability") < 0) | (F.col("dispute_probability") > 1)).count() == 0
    labelled = p.join(wb.stage_laytime.select("laytime_id", F.col("disputed").cast("double").alias("label")), "laytime_id")
    assert labelled.count() == wb.stage_laytime.filter(models.holdout("laytime_id")).count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="dispute_probability", labelCol="label").evaluate(labelled)
    assert auc >= 0.60


def test_tce_model_quality(spark, sf):
    pnl = catalog.voyage_pnl(spark, sf)
    pred = catalog.tce_estimate_model(spark, sf).join(pnl.select("voyage_id", "tce_usd"), "voyage_id")
    mean = pnl.filter(~models.holdout("voyage_id") & F.col("tce_usd").isNotNull()).agg(F.avg("tce_usd")).first()[0]
    r = pred.agg(F.sqrt(F.avg((F.col("predicted_tce") - F.col("tce_usd")) ** 2)).alias("m"),
                 F.sqrt(F.avg((F.lit(mean) - F.col("tce_usd")) ** 2)).alias("b")).first()
    assert r.m <= 0.8 * r.b


def test_identity_groups_join_spellings_to_hulls(spark, sf):
    groups = catalog.vessel_identity_groups(spark, sf)
    rows = groups.collect()
    by_node = {(r.node_type, r.node_value): r.identity_id for r in rows}
    assert {r.node_type for r in rows} <= {"spelling", "name", "imo"}
    imo = {r.imo_number: r.vessel for r in catalog.attach_imo(spark, sf).filter(F.col("imo_number").isNotNull()).collect()}
    raw = catalog.workbench(spark, sf).attach_imo.filter(F.col("imo_number").isNotNull()).select("vessel_raw", "imo_number")
    for r in raw.limit(50).collect():
        assert by_node[("spelling", r.vessel_raw)] == by_node[("imo", r.imo_number)]
    assert imo
