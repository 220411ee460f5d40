"""Jobs started from source exports instead of landed tables."""

import os
import tempfile
from xml.sax.saxutils import escape

from pyspark.sql import functions as F
from test_sources import _write_xlsx

from voyage_ledger.plans import catalog, jobs
from voyage_ledger.sources.exports import write_export_csv
from voyage_ledger.sources.landing import read_feed_lines
from voyage_ledger.sources.tables import RAW_TABLE_NAMES, RawTables


def _export(raw, folder):
    """The tables of a landing folder in the formats that the sources send."""
    for name in set(RAW_TABLE_NAMES) - {"tracker_rows", "broker_feed"}:
        write_export_csv(raw[name].coalesce(1), f"{folder}/{name}.csv")
    books, feeds = {}, {}
    for r in raw["tracker_rows"].collect():
        cells = {chr(65 + i): ("inline", escape(c)) for i, c in enumerate(r.cells or []) if c is not None}
        books.setdefault(r.workbook, {}).setdefault(r.sheet, {})[r.row_no] = cells
    for name, sheets in books.items():
        _write_xlsx(f"{folder}/{name.removesuffix('.xlsx')}.xlsx", sheets)
    for r in raw["broker_feed"].orderBy("feed_file", "line_no").collect():
        feeds.setdefault(r.feed_file, []).append((r.line or "").replace("\n", " "))
    for name, lines in feeds.items():
        with open(f"{folder}/{name.removesuffix('.jsonl')}.jsonl", "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_build_from_exports_equals_build_from_tables(spark, data_dir):
    landing = os.path.join(data_dir, "sf0.001")
    exports, mart = tempfile.mkdtemp(prefix="exports-"), tempfile.mkdtemp(prefix="mart-")
    _export(RawTables(spark, landing), exports)
    jobs.build_mart(spark, exports, mart, fmt="csv")
    assert _same(jobs.read_mart(spark, mart, "voyage_legs"), catalog.voyage_legs(spark, landing))
    version = jobs.current_version(spark, mart)
    positions = spark.read.parquet(f"{mart}/{version}/staging/stage_open_positions")
    assert positions.count() == catalog.stage_open_positions(spark, landing).count() > 0
    assert (spark.read.parquet(f"{mart}/{version}/staging/read_broker_messages").count()
            == catalog.read_broker_messages(spark, landing).count() > 0)


def test_feed_lines_are_numbered_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    for name in ("a", "b"):
        with open(f"{folder}/{name}.jsonl", "w") as f:
            f.writelines(f"{name}{i}\n" for i in range(1, 3001))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_feed_lines(spark, folder)
        assert got.count() == 6000
        assert got.filter(F.concat(F.substring("feed_file", 1, 1), "line_no") != F.col("line")).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_port_joins_leave_the_voyages_in_place(spark, data_dir):
    """Even where automatic broadcasts are off, as for tables of unknown size."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        keys = catalog.resolve_port_keys(spark, os.path.join(data_dir, "sf0.001"))
        plan = keys._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
