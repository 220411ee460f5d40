"""Jobs and streams on the shipped sf0.001 tables, written to fresh folders."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from voyage_ledger.plans import catalog, jobs
from voyage_ledger.sources import broker
from voyage_ledger.streaming.broker_feed import broker_feed_stream
from voyage_ledger.streaming.claims import claims_stream_latest
from voyage_ledger.streaming.port_costs import port_costs_stream


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_equal_batch(spark, sf):
    out = tempfile.mkdtemp(prefix="stream-test-")
    wb = catalog.workbench(spark, sf)
    msgs = broker_feed_stream(spark, sf, f"{out}/broker", glob="broker_feed.parquet")
    assert _same(msgs, broker.read_broker_messages(wb.raw["broker_feed"]))
    totals = port_costs_stream(spark, sf, f"{out}/ports", glob="port_costs.parquet")
    assert _same(totals.select("voyage_id", "port_type", F.round("fees_usd", 4), F.round("canal_usd", 4)),
                 wb.port_costs_per_voyage.select("voyage_id", "port_type", F.round("fees_usd", 4), F.round("canal_usd", 4)))
    claims = claims_stream_latest(spark, sf, f"{out}/claims", glob="tracker_rows.parquet")
    assert _same(claims, wb.latest_claim)
    # A rerun over the same checkpoint adds nothing.
    again = broker_feed_stream(spark, sf, f"{out}/broker", glob="broker_feed.parquet")
    assert again.count() == msgs.count()


def test_build_mart_and_rerun(spark, sf):
    out = tempfile.mkdtemp(prefix="mart-test-")
    first = {r.table_name: r.rows for r in jobs.build_mart(spark, sf, out, version="v1").collect()}
    wb = catalog.workbench(spark, sf)
    assert first["voyage_legs"] == wb.voyage_legs.count()
    assert first["dim_port"] == wb.dim_port.count()
    assert jobs.current_version(spark, out) == "v1"
    second = {r.table_name: r.rows for r in jobs.build_mart(spark, sf, out, version="v2").collect()}
    assert first == second and jobs.current_version(spark, out) == "v2"
    assert _same(jobs.read_mart(spark, out, "voyage_legs"), wb.voyage_legs)
    quarantined = spark.read.parquet(f"{out}/v2/_quarantine/voyages")
    assert quarantined.select("voyage_id").distinct().count() == wb.stage_voyages.count() - wb.enrich_voyages.count()


def test_clean_all_counts(spark, sf):
    out = tempfile.mkdtemp(prefix="clean-test-")
    got = {r.output: r.rows for r in jobs.clean_all(spark, sf, out).collect()}
    wb = catalog.workbench(spark, sf)
    assert got["voyages"] == wb.raw["voyages"].count()
    assert got["laytime_statements"] == wb.impute_laytime.count()
    assert got["open_positions"] == wb.backfill_positions.count()
    assert got["broker_messages"] == broker.read_broker_messages(wb.raw["broker_feed"]).count()


def test_streams_resume_without_loss_or_repeats(spark, sf):
    """Feed lines and port-cost lines land in two files; the streams are
    stopped after the first and restarted when the second arrives."""
    from voyage_ledger.sources.tables import RAW_SCHEMAS

    wb = catalog.workbench(spark, sf)
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="resume-")
    feed = spark.read.schema(RAW_SCHEMAS["broker_feed"]).parquet(f"{sf}/broker_feed.parquet")
    lines = spark.read.schema(RAW_SCHEMAS["port_costs"]).parquet(f"{sf}/port_costs.parquet")
    cut = feed.approxQuantile("line_no", [0.5], 0.0)[0]
    feed.filter(F.col("line_no") <= cut).coalesce(1).write.mode("append").parquet(f"{landing}/feed")
    lines.filter(F.col("port_call_id") <= "PC000000000120").coalesce(1).write.mode("append").parquet(f"{landing}/ports")
    first = broker_feed_stream(spark, f"{landing}/feed", f"{out}/broker")
    port_costs_stream(spark, f"{landing}/ports", f"{out}/ports")
    assert 0 < first.count() < broker.read_broker_messages(feed).count()
    feed.filter(F.col("line_no") > cut).coalesce(1).write.mode("append").parquet(f"{landing}/feed")
    lines.filter(F.col("port_call_id") > "PC000000000120").coalesce(1).write.mode("append").parquet(f"{landing}/ports")
    msgs = broker_feed_stream(spark, f"{landing}/feed", f"{out}/broker")
    totals = port_costs_stream(spark, f"{landing}/ports", f"{out}/ports")
    assert _same(msgs, broker.read_broker_messages(feed))
    assert _same(totals.select("voyage_id", "port_type", F.round("fees_usd", 4), F.round("canal_usd", 4)),
                 wb.port_costs_per_voyage.select("voyage_id", "port_type", F.round("fees_usd", 4), F.round("canal_usd", 4)))
