"""Changes between an earlier mart and today's."""

import datetime as dt
import os
import tempfile

from voyage_ledger.plans import catalog, jobs
from voyage_ledger.plans.restatement import changed_results, mart_changes

SCHEMA = "voyage_id string, gross_freight_revenue_usd double, total_voyage_cost_usd double"


def test_changes_of_made_up_results(spark):
    before = spark.createDataFrame([("same", 1.0, 2.0), ("gone", 1.0, None), ("cost", 1.0, 2.0), ("known", None, 2.0),
                                    ("cents", 1.0, 2.0), ("none", None, None)], SCHEMA)
    after = spark.createDataFrame([("same", 1.0, 2.0), ("new", 1.0, 2.0), ("cost", 1.0, 2.1), ("known", 1.0, 2.0),
                                   ("cents", 1.004, 2.0), ("none", None, None)], SCHEMA)
    assert {r.voyage_id: r.change for r in changed_results(before, after).collect()} == {
        "gone": "removed", "new": "added", "cost": "restated", "known": "restated"}
    assert changed_results(after, after).isEmpty()


def test_earlier_mart_stays_readable_and_later_voyages_are_added(spark, data_dir):
    wb = catalog.workbench(spark, os.path.join(data_dir, "sf0.001"))
    mart, last = tempfile.mkdtemp(prefix="restated-"), dt.date(2023, 6, 30)
    changes = {r.voyage_id: r for r in mart_changes(spark, wb, mart, earlier=last).collect()}
    first, second = [version for _, version in sorted(jobs._published(spark, mart))]
    before = {r.voyage_id: r for r in jobs.read_mart(spark, mart, "voyage_pnl", first).collect()}
    after = {r.voyage_id: r for r in jobs.read_mart(spark, mart, "voyage_pnl", second).collect()}
    assert after.keys() == {r.voyage_id for r in wb.voyage_pnl.collect()}
    assert all(r.cp_date is None or r.cp_date <= last for r in before.values()) and before
    assert {v for v, r in changes.items() if r.change == "added"} == after.keys() - before.keys()
    assert {v for v, r in changes.items() if r.change == "removed"} == before.keys() - after.keys()
    assert any(r.change == "restated" for r in changes.values())
