"""Linkage rules on small invented trackers and exports."""

import tempfile

from pyspark.sql import functions as F

from voyage_ledger.operators import linkage
from voyage_ledger.plans.workbench import Workbench
from voyage_ledger.sources import broker, sheets
from voyage_ledger.sources.tables import RAW_SCHEMAS

from conftest import raw_tables


def _pos_sheet(rows):
    header = ["Vessel", "Voy Ref (ERP)", "Charterer", "Load Port", "Disch Port", "Grade", "Qty (MT)", "WS Rate",
              "Est. TCE ($/d)", "Status", "Notes / Internal Ref"]
    cells = [header] + rows
    return [dict(workbook="w.xlsx", sheet="Open Positions", row_no=i + 1, cells=c) for i, c in enumerate(cells)]


def _voy(vid, row_no, charterer="Acme", load="Bonny", disch="Rotterdam", grade="Light", qty="100000"):
    return dict(voyage_id=vid, imo_number="1", vessel_name="Nord Apex", load_port=load, discharge_port=disch,
                discharge_country="NL", discharge_region="NWE", cargo_grade=grade, cargo_qty_mt=qty,
                charterer=charterer, row_no=row_no)


def _bench(spark, voyages, positions, claims=None, **more):
    tracker = _pos_sheet(positions)
    if claims:
        hdr = ["Voy Ref", "Claimed (USD)", "Agreed (USD)", "Status"]
        tracker += [dict(workbook="w.xlsx", sheet="Demurrage Claims", row_no=i + 1, cells=c)
                    for i, c in enumerate([hdr] + claims)]
    raw = raw_tables(spark, voyages=voyages, tracker_rows=tracker,
                     vessels=[dict(imo_number="1", vessel_name="Nord Apex", row_no=1)], **more)
    return Workbench(spark, raw=raw, keep="none")


def _p(charterer="Acme", load="Bonny", disch="Rotterdam", grade="Light", qty="100000", ref=None, est=None):
    return ["N.Apex", ref, charterer, load, disch, grade, qty, None, est, "Fixed", None]


def test_scores_and_threshold(spark):
    voyages = [_voy("V1", 1)]
    positions = [
        _p(disch="Elsewhere"),                 # one port wrong: 85, linked
        _p(grade="Heavy", qty="50000"),        # grade and quantity wrong: 80
        _p(charterer="Other"),                 # charterer wrong: 75
        _p(qty="102000"),                      # quantity exactly 2% off: 100
        _p(qty="102001"),                      # just over 2%: 90
    ]
    wb = _bench(spark, voyages, positions)
    got = {r.row_no: (r.top_score, r.voy_ref) for r in wb.link_positions.collect()}
    assert got == {2: (85, "V1"), 3: (80, None), 4: (75, None), 5: (100, "V1"), 6: (90, "V1")}
    cands = {(r.row_no, r.voyage_id): r.score for r in linkage.score_candidates(wb.attach_imo, wb.stage_voyages).collect()}
    assert cands == {(2, "V1"): 85, (5, "V1"): 100, (6, "V1"): 90}


def test_tie_goes_to_earliest_voyage(spark):
    voyages = [_voy("V9", 9), _voy("V3", 3), _voy("V5", 5, grade="Other")]
    wb = _bench(spark, voyages, [_p(), _p(grade="Other")])
    assert sorted((r.top_score, r.voy_ref, r.ambiguous) for r in wb.link_positions.collect()) == [
        (100, "V3", True), (100, "V5", False)]


def test_best_match_equals_brute_force(spark):
    """Pattern search against scoring every same-vessel pair."""
    import itertools

    charterers, loads, grades, qtys = ["A", "B"], ["P", "Q", None], ["G", None], ["100", "101", "98", "150", None]
    voyages = [_voy(f"V{i}", i, c, l, "D", g, q) for i, (c, l, g, q) in
               enumerate(itertools.product(charterers, loads, grades, qtys[:3]))]
    positions = [_p(c, l, d, g, q) for c, l, d, g, q in
                 itertools.product(charterers, loads, ["D", None], grades, qtys)]
    wb = _bench(spark, voyages, positions)
    best = {r.row_no: r.top_score for r in wb.link_positions.collect()}
    all_pairs = linkage.score_candidates(wb.attach_imo, wb.stage_voyages, min_score=0)
    brute = {r.row_no: r.m for r in all_pairs.groupBy("row_no").agg(F.max("score").alias("m")).collect()}
    assert best == brute
    tops = all_pairs.groupBy("row_no").agg(F.max("score").alias("m")).join(all_pairs, "row_no").filter(
        F.col("score") == F.col("m")).groupBy("row_no").count()
    tied = {r.row_no: r["count"] > 1 for r in tops.collect()}
    assert {r.row_no: r.ambiguous for r in wb.link_positions.collect()} == tied


def test_latest_claim_and_imputation(spark):
    claims = [
        ["V1", "1,000", "800", "Open"],
        ["V2", "1000", "0", "Open"],
        ["V3", "1000", None, "AGREED"],
        ["V4", "1000", None, "Open"],
        ["V5", "500", None, "Open"],
        ["V5", None, None, "Open"],     # a later row with blank amounts wins whole
    ]
    statements = [dict(laytime_id=f"L{i}", voyage_id=f"V{i}", imo_number="1", amount_usd="TBD") for i in range(1, 6)]
    wb = _bench(spark, [], [], claims, laytime_statements=statements)
    got = {r.laytime_id: r.amount_usd for r in wb.impute_laytime.collect()}
    assert got == {"L1": 800.0, "L2": 0.0, "L3": 1000.0, "L4": 720.0}
    missing = linkage.statements_without_amount(wb.stage_laytime, wb.latest_claim).collect()
    assert [r.laytime_id for r in missing] == ["L5"]


def test_estimates_last_non_null(spark):
    wb = _bench(spark, [_voy("V1", 1)], [_p(ref="V1", est="10"), _p(ref="V1", est="20"), _p(ref="V1", est=None)])
    assert [(r.voy_ref, r.est_tce) for r in wb.estimated_tce.collect()] == [("V1", 20.0)]


def test_sheet_extraction(spark):
    rows = [
        ("a.xlsx", 1, ["Tracker"]), ("a.xlsx", 2, []),
        ("a.xlsx", 3, ["x", " VOY REF (ERP) ", "Charterer", "charterer"]),
        ("a.xlsx", 4, ["v", "V1", "first", "second"]),
        ("a.xlsx", 5, [None, "  "]),
        ("a.xlsx", 6, ["v", "V2"]),
        ("b.xlsx", 1, ["no header here"]), ("b.xlsx", 2, ["V3"]),
    ]
    df = spark.createDataFrame([(w, "Open Positions", r, c) for w, r, c in rows],
                               "workbook string, sheet string, row_no long, cells array<string>")
    out = sheets.sheet_table(df, "Open Positions", ["voy ref (erp)"], {"voy ref (erp)": "ref", "charterer": "ch",
                                                                        "grade": "gr"})
    assert sorted((r.workbook, r.row_no, r.ref, r.ch, r.gr) for r in out.collect()) == [
        ("a.xlsx", 4, "V1", "second", None), ("a.xlsx", 6, "V2", None, None)]
    assert [r.workbook for r in sheets.sheets_without_header(df, "Open Positions", ["voy ref (erp)"]).collect()] == ["b.xlsx"]


def test_broker_lines(spark):
    # Invented feed lines: a message, a blank line, a message with a numeric
    # id, a line missing a key, truncated JSON and a JSON array.
    ok = '{"message_id": "M1", "received_at": "2022-01-01 00:00:00", "from": "a@b.example", "subject": "s", "body": "line\\nbreak é"}'
    num = '{"body": "b", "subject": null, "from": "x", "received_at": "r", "message_id": 7}'
    lines = [ok, "   ", num, '{"message_id": "M3"}', '{"message_id": "M4", "rec', '[1, 2]']
    feed = spark.createDataFrame([("f.jsonl", i + 1, l) for i, l in enumerate(lines)],
                                 "feed_file string, line_no long, line string")
    msgs = broker.read_broker_messages(feed).orderBy("line_no").collect()
    assert [(m.line_no, m.message_id) for m in msgs] == [(1, "M1"), (3, "7")]
    assert msgs[0].body == "line\nbreak é" and msgs[1].subject is None
    bad = {r.line_no: r.reason for r in broker.quarantined_broker_lines(feed).collect()}
    assert set(bad) == {4, 5, 6} and bad[4].startswith("missing key")


def test_linking_sends_no_table_whole_to_every_task(spark):
    """Positions, voyages and invoices all grow, so every join on the way from
    the tracker to the estimates shuffles both sides."""
    folder = tempfile.mkdtemp(prefix="landing-test-")
    for name in ("tracker_rows", "vessels", "voyages", "freight_invoices"):
        spark.createDataFrame([], RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    wb = Workbench(spark, folder, keep="none")
    for linked in (linkage.score_candidates(wb.attach_imo, wb.stage_voyages), wb.link_positions, wb.estimated_tce):
        plan = linked._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
