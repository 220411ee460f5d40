"""Later batches merged into a published mart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from voyage_ledger.plans import catalog, jobs
from voyage_ledger.plans.upsert import merge_voyage_legs
from voyage_ledger.sources.tables import RawTables


@pytest.fixture(scope="module")
def merged(spark, data_dir):
    """A mart built in full, then a batch of four voyages, one of which comes
    back with a second invoice (made up for the test)."""
    folder, mart = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="merge-test-")
    jobs.build_mart(spark, folder, mart, version="full")
    wb = catalog.workbench(spark, folder)
    chosen = [r.voyage_id for r in wb.enrich_voyages.orderBy("voyage_id").limit(4).collect()]
    frames = {name: wb.raw[name] for name in ("vessels", "tracker_rows", "flat_rates", "broker_feed")}
    for name in ("voyages", "freight_invoices", "port_costs", "bunker_stems", "laytime_statements"):
        frames[name] = wb.raw[name].filter(F.trim("voyage_id").isin(chosen))
    again = frames["freight_invoices"].filter(F.trim("voyage_id") == chosen[0]).withColumn("invoice_id", F.lit("again"))
    frames["freight_invoices"] = frames["freight_invoices"].unionByName(again)
    legs = merge_voyage_legs(spark, mart, RawTables(spark, None, overrides=frames), "batch")
    return mart, chosen, legs


def test_unsound_voyage_loses_its_legs_and_others_keep_theirs(spark, merged):
    mart, chosen, legs = merged
    before = {r.voyage_id: r for r in jobs.read_mart(spark, mart, "voyage_legs", "full").collect()}
    after = {r.voyage_id: r for r in legs.collect()}
    assert set(before) - set(after) == {f"{chosen[0]}-L", f"{chosen[0]}-B"} and set(after) <= set(before)
    assert all(after[v].leg_id == before[v].leg_id for v in after)
    assert all(after[v].tce == pytest.approx(before[v].tce) for v in after if before[v].tce is not None)


def test_merged_version_is_current_and_shares_untouched_buckets(spark, merged):
    mart, _, legs = merged
    assert jobs.current_version(spark, mart) == "batch"
    assert jobs.read_mart(spark, mart, "voyage_legs").count() == legs.count()
    table = jobs.legs_table(spark, mart)
    first, second = table.manifest(1)["folders"], table.manifest(2)["folders"]
    assert 0 < sum(first[b] != second.get(b) for b in first) <= 8 < len(first)
