"""Workbook decoding and CSV exports, round-tripped through real files in a
fresh folder."""

import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from voyage_ledger import config
from voyage_ledger.operators.staging import stage_open_positions
from voyage_ledger.plans.workbench import Workbench
from voyage_ledger.sources import broker
from voyage_ledger.sources.exports import read_export_csv, write_export_csv
from voyage_ledger.sources.tables import RAW_SCHEMAS, read_raw_table
from voyage_ledger.sources.workbook import read_workbook_cells

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _write_xlsx(path, sheets):
    """A minimal workbook; sheets maps a title to {row_no: {col_letter: (type, value)}}.
    All content is invented for the test."""
    shared = []
    with zipfile.ZipFile(path, "w") as z:
        book = [f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>']
        rels = ['<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">']
        for i, (title, rows) in enumerate(sheets.items(), start=1):
            book.append(f'<sheet name="{title}" sheetId="{i}" r:id="rId{i}"/>')
            rels.append(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" Type="ws"/>')
            xml = [f'<worksheet xmlns="{_MAIN}"><sheetData>']
            for r, cells in sorted(rows.items()):
                xml.append(f'<row r="{r}">')
                for col, (kind, value) in sorted(cells.items()):
                    ref = f"{col}{r}"
                    if kind == "s":
                        shared.append(value)
                        xml.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
                    elif kind == "inline":
                        xml.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
                    elif kind == "formula":
                        xml.append(f'<c r="{ref}"><f>A1*2</f><v>{value}</v></c>')
                    else:
                        xml.append(f'<c r="{ref}"><v>{value}</v></c>')
                xml.append("</row>")
            xml.append("</sheetData></worksheet>")
            z.writestr(f"xl/worksheets/sheet{i}.xml", "".join(xml))
        book.append("</sheets></workbook>")
        rels.append("</Relationships>")
        z.writestr("xl/workbook.xml", "".join(book))
        z.writestr("xl/_rels/workbook.xml.rels", "".join(rels))
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_MAIN}">{sst}</sst>')


def test_workbook_cells_feed_sheet_extraction(spark):
    folder = tempfile.mkdtemp(prefix="xlsx-test-")
    _write_xlsx(os.path.join(folder, "tracker.xlsx"), {
        "Open Positions": {
            1: {"A": ("s", "Open positions")},
            3: {"A": ("s", "Vessel"), "B": ("s", "Voy Ref (ERP)"), "C": ("inline", "Charterer"), "D": ("s", "Qty (MT)"),
                "E": ("s", "Est. TCE ($/d)")},
            4: {"A": ("s", "N.Apex"), "B": ("s", "V1"), "C": ("s", "Acme"), "D": ("n", "101000"), "E": ("formula", "39000.5")},
            5: {"A": ("s", "STR"), "C": ("s", "Borealis")},
        },
        "Notes": {1: {"B": ("s", "free text")}},
    })
    cells = read_workbook_cells(spark, folder)
    got = {(r.sheet, r.row_no): r.cells for r in cells.collect()}
    assert got[("Open Positions", 4)] == ["N.Apex", "V1", "Acme", "101000", "39000.5"]
    assert got[("Open Positions", 5)] == ["STR", None, "Borealis"]
    assert got[("Notes", 1)] == [None, "free text"]
    staged = {r.row_no: r for r in stage_open_positions(cells).collect()}
    assert staged[4].qty_mt == 101000.0 and staged[4].est_tce_usd_day == 39000.5 and staged[4].voy_ref == "V1"
    assert staged[5].voy_ref is None and staged[5].charterer == "Borealis"
    assert config.OPEN_POSITIONS_SHEET == "Open Positions"


def test_csv_export_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    # Invented rows with a doubled quote, a comma and a line break in a field.
    rows = [("V1", 'a "quoted" name', "1,234.5", None), ("V2", "two\nlines", "7", "x")]
    df = spark.createDataFrame(rows, "voyage_id string, vessel_name string, laden_days string, charterer string")
    write_export_csv(df, f"{folder}/voyages")
    schema = RAW_SCHEMAS["voyages"]
    back = read_export_csv(spark, f"{folder}/voyages", schema)
    got = sorted((r.voyage_id, r.vessel_name, r.laden_days, r.charterer, r.row_no) for r in back.collect())
    assert [g[:4] for g in got] == sorted(rows)
    assert sorted(g[4] for g in got) == [1, 2]


def test_feed_line_must_be_one_object(spark):
    """Lines made up for the test: one that closes the list around it and opens
    it again, one with text behind it, and one that repeats a key."""
    good = '{"message_id":"m","received_at":"r","from":"f","subject":"s","body":5}'
    lines = [good, good + '],"lines":[' + good, good + "," + good, good + " x", good + '],"other":[' + good,
             '{"message_id":"a","message_id":"b","received_at":null,"from":"f","subject":"s","body":"]}"}', "[" + good + "]"]
    feed = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "feed_file string, line_no long, line string")
    got = {r.line_no: (r.message_id, r.received_at, r.body) for r in broker.read_broker_messages(feed).collect()}
    assert got == {0: ("m", "r", "5"), 5: ("b", None, "]}")}
    assert {r.line_no for r in broker.quarantined_broker_lines(feed).collect()} == {1, 2, 3, 4, 6}


def test_landed_tables_are_not_sent_whole_to_every_task(spark):
    """However small its files look, a landed table is shuffled for a join, also
    once it is reduced; a dimension marked for broadcast still moves no facts."""
    folder = tempfile.mkdtemp(prefix="landing-test-")
    for name in ("voyages", "freight_invoices"):
        spark.createDataFrame([], RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    voyages = read_raw_table(spark, folder, "voyages")
    invoices = read_raw_table(spark, folder, "freight_invoices").groupBy("voyage_id").count()
    positions = spark.range(10).select(F.col("id").cast("string").alias("voyage_id"))

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    for joined in (positions.join(voyages, "voyage_id"), positions.join(invoices, "voyage_id", "left")):
        assert "SortMergeJoin" in plan(joined) and "Broadcast" not in plan(joined)
    assert "BroadcastHashJoin" in plan(voyages.join(F.broadcast(positions), "voyage_id"))


def test_stored_tables_are_not_sent_whole_to_every_task(spark):
    """What is computed from landed tables and kept grows with them, so a join
    shuffles it as well; a small dimension is still broadcast."""
    folder = tempfile.mkdtemp(prefix="landing-test-")
    for name in ("tracker_rows", "vessels"):
        spark.createDataFrame([], RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    wb = Workbench(spark, folder)
    keys = spark.range(10).select(*[F.col("id").cast("string").alias(c) for c in ("voy_ref", "imo_number")])

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    for kept in (wb.latest_claim, wb.stage_open_positions, wb.attach_imo.drop("imo_number")):
        joined = plan(keys.join(kept, "voy_ref", "left"))
        assert "SortMergeJoin" in joined and "Broadcast" not in joined
    assert "BroadcastHashJoin" in plan(keys.join(wb.dim_vessel, "imo_number"))
