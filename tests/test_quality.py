"""Each check must flag a planted fault and pass clean input."""

import tempfile

from pyspark.sql import functions as F

from voyage_ledger.operators import quality, staging
from voyage_ledger.sources.tables import RAW_SCHEMAS, read_raw_table


def test_reconcile_tolerance(spark):
    legs = spark.createDataFrame(
        [("V1-L", 600.0, 10.0), ("V1-B", 401.0, 0.0), ("V2-L", 600.0, 10.0), ("V2-B", 401.01, 0.0)],
        "voyage_id string, allocated_freight_usd double, bunker_cost_usd double")
    inv = spark.createDataFrame([("V1", 1000.0), ("V2", 1000.0)], "voyage_id string, gross_freight_usd double")
    bad = quality.reconcile_freight(legs, inv).collect()
    assert [r.voyage_id for r in bad] == ["V2"] and round(bad[0].gap, 2) == 1.01
    stems = spark.createDataFrame([("V1", 5.0), ("V1", None), ("V2", 9.0)], "voyage_id string, total_cost_usd double")
    assert [r.voyage_id for r in quality.reconcile_bunker(legs, stems).collect()] == ["V1"]


def test_one_per_voyage_and_references(spark):
    inv = spark.createDataFrame([("I1", "V1"), ("I2", "V1"), ("I3", "V9")], "invoice_id string, voyage_id string")
    lay = spark.createDataFrame([("L1", "V1")], "laytime_id string, voyage_id string")
    dups = quality.check_one_per_voyage(inv, lay).collect()
    assert [(r.source, r.voyage_id, r.rows) for r in dups] == [("freight_invoices", "V1", 2)]
    voy = spark.createDataFrame([("V1",), ("V2",)], "voyage_id string")
    empty_l = spark.createDataFrame([], "laytime_id string, voyage_id string")
    unknown = spark.createDataFrame([("PC9", "GBP"), ("PC9", "GBP")], "port_call_id string, currency string")
    stems = spark.createDataFrame([("S1", "V2")], "stem_id string, voyage_id string")
    ports = spark.createDataFrame([("PC1", "V7")], "port_call_id string, voyage_id string")
    refs = {(r.check, r.ref) for r in quality.check_references(voy, inv, lay, empty_l, unknown, stems, ports).collect()}
    assert refs == {("no_invoice", "V2"), ("no_laytime", "V2"), ("unknown_currency", "PC9"),
                    ("orphan_cost", "I3"), ("orphan_cost", "PC1")}


def test_constraints_count_every_duplicate_row(spark):
    dim = spark.createDataFrame([(1, "A"), (1, "B"), (2, "B"), (None, "C")], "cargo_id int, cargo_grade string")
    rows = quality.check_constraints({"dim_cargo": dim}, [("dim_cargo", "primary_key", "cargo_id"),
                                                         ("dim_cargo", "not_null", "cargo_id"),
                                                         ("dim_cargo", "unique", "cargo_grade")]).collect()
    got = {(r.rule, r.column_name): (r.violations, r.passed) for r in rows}
    assert got == {("primary_key", "cargo_id"): (2, False), ("not_null", "cargo_id"): (1, False),
                   ("unique", "cargo_grade"): (2, False)}


def test_constraints_read_each_key_column_once(spark):
    """Both rules of a column are read off one count of its values."""
    rules = [("dim_cargo", "primary_key", "id"), ("dim_cargo", "not_null", "id")]
    checked = quality.check_constraints({"dim_cargo": spark.range(3)}, rules)
    assert checked._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
    assert {(r.rule, r.violations) for r in checked.collect()} == {("primary_key", 0), ("not_null", 0)}


def test_budget_and_leg_shape(spark):
    pos = spark.createDataFrame([("V1",), (None,), (None,)], "voy_ref string")
    r = quality.check_missing_budget(pos, max_missing=1).first()
    assert (r.observed, r.expected, r.passed) == (2, 1, False)
    legs = spark.createDataFrame([("V1-L",), ("V1-X",), ("V2-B",)], "voyage_id string")
    enriched = spark.createDataFrame([("V1",), ("V2",)], "voyage_id string")
    got = {x.check: (x.observed, x.expected, x.passed) for x in quality.check_leg_shape(legs, enriched).collect()}
    assert got == {"leg_count": (3, 4, False), "leg_suffix": (1, 0, False)}


def test_metric(spark):
    df = spark.range(10)
    assert quality.check_metric(spark, "n", df.select(F.count(F.lit(1))), 10).first().passed
    assert not quality.check_metric(spark, "n", df.select(F.count(F.lit(1))), 11).first().passed
    assert quality.check_metric(spark, "positive", df.select(F.min("id") >= 0)).first().passed


def test_reconciling_sends_no_table_whole_to_every_task(spark):
    """Legs are matched with as many invoices and stems, so both sides are shuffled."""
    folder = tempfile.mkdtemp(prefix="landing-test-")
    for name in ("freight_invoices", "bunker_stems"):
        spark.createDataFrame([], RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    invoices = staging.stage_invoices(read_raw_table(spark, folder, "freight_invoices"))
    stems = staging.stage_bunker_stems(read_raw_table(spark, folder, "bunker_stems"))
    legs = spark.range(10).select(F.concat("id", F.lit("-L")).alias("voyage_id"),
                                  *[F.rand().alias(c) for c in ("allocated_freight_usd", "bunker_cost_usd")])
    for gaps in (quality.reconcile_freight(legs, invoices), quality.reconcile_bunker(legs, stems)):
        plan = gaps._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
