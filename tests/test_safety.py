"""Reruns, changed inputs, faithful exports and reports of dropped records."""

import os
import shutil
import tempfile

import pytest
from conftest import raw_frame

from voyage_ledger.operators.cleaning import unknown_currency_lines
from voyage_ledger.operators.dropped import dropped_inputs
from voyage_ledger.operators.graph import connected_components
from voyage_ledger.operators.staging import stage_demurrage_claims, stage_laytime, stage_port_costs
from voyage_ledger.plans import catalog, jobs
from voyage_ledger.sources.broker import quarantined_broker_lines, read_broker_messages
from voyage_ledger.sources.exports import read_export_csv, write_export_csv


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).selectExpr("(id * 7919) % 301 as src", "((id + 1) * 7919) % 301 as dst")
    assert {(r.component, r.component_size) for r in connected_components(edges).collect()} == {(0, 301)}


def test_marker_keeps_the_last_complete_version(spark):
    mart = tempfile.mkdtemp(prefix="marker-")
    assert jobs.current_version(spark, mart) is None
    for version in ("b", "a", "c"):
        jobs.publish(spark, mart, version)
        assert jobs.current_version(spark, mart) == version
    # A version whose writing was stopped is never named, and its folder not reused.
    os.makedirs(f"{mart}/half/voyage_legs")
    spark.range(1).write.parquet(f"{mart}/half/voyage_legs/part")
    assert jobs.current_version(spark, mart) == "c"
    with pytest.raises(FileExistsError):
        jobs.build_mart(spark, mart, mart, version="half")


def test_replaced_file_gives_new_results(spark, data_dir):
    landing = tempfile.mkdtemp(prefix="landing-")
    for name in os.listdir(f"{data_dir}/sf0.001"):
        if name.split(".")[0] in ("vessels", "voyages"):
            shutil.copyfile(f"{data_dir}/sf0.001/{name}", f"{landing}/{name}")
    assert catalog.stage_voyages(spark, landing).count() > 1
    one = spark.read.parquet(f"{landing}/voyages.parquet").limit(1).toPandas()
    one.to_parquet(f"{landing}/voyages.parquet")
    assert catalog.stage_voyages(spark, landing).count() == 1


def test_exports_keep_spaces_and_empty_text(spark):
    rows = [(" a ", ""), (None, 'say "x",\nthen'), ("", None), ("\\", " ")]
    df = spark.createDataFrame(rows, "a string, b string")
    out = tempfile.mkdtemp(prefix="export-") + "/t"
    write_export_csv(df, out)
    assert sorted(map(tuple, read_export_csv(spark, out, df.schema).collect()), key=str) == sorted(rows, key=str)


def test_only_one_json_object_per_line(spark):
    """Made-up feed lines, most of them broken on purpose."""
    good = '{"message_id":"1","received_at":"x","from":"a","subject":"s","body":"b"}'
    lines = [good, f" {good} ", f"{good} {good}", f"{good},{good}", f"{good} tail", good.replace('"', "'"), "[1]", "null",
             f"{good}] [{good}", '{"message_id":"1"}', " ", good[:-3]]
    feed = raw_frame(spark, "broker_feed", [{"feed_file": "f", "line_no": i, "line": x} for i, x in enumerate(lines)])
    assert sorted(r.line_no for r in read_broker_messages(feed).collect()) == [0, 1]
    assert sorted(r.line_no for r in quarantined_broker_lines(feed).collect()) == [2, 3, 4, 5, 6, 7, 8, 9, 11]


def test_dropped_records_are_listed(spark):
    """One planted fault of each kind."""
    tracker = raw_frame(spark, "tracker_rows", [
        {"workbook": "w", "sheet": "Demurrage Claims", "row_no": 1, "cells": ["Voy Ref", "only"]},
        {"workbook": "w", "sheet": "Notes", "row_no": 1, "cells": ["free text"]}])
    feed = raw_frame(spark, "broker_feed", [{"feed_file": "f", "line_no": 4, "line": "{}"}, {"feed_file": "f", "line_no": 5, "line": "x"}])
    line = {"port_call_id": "P1", "voyage_id": "V1", "currency": " gbp "}
    costs = stage_port_costs(raw_frame(spark, "port_costs", [line, line, {"port_call_id": "P2", "voyage_id": "V1", "currency": "USD"}]))
    laytime = stage_laytime(raw_frame(spark, "laytime_statements", [{"laytime_id": "L1", "voyage_id": "V1", "amount_usd": "TBD"}]))
    got = dropped_inputs(tracker, feed, costs, laytime, stage_demurrage_claims(tracker)).collect()
    assert sorted(map(tuple, got), key=str) == [
        ("broker_line", "f:4", "missing_key", None), ("broker_line", "f:5", "not_one_object", None),
        ("laytime_statement", "L1", "no_usable_amount", None), ("port_cost_line", "P1", "unknown_currency", "GBP"),
        ("tracker_sheet", "w/Demurrage Claims", "no_header", None)]
    assert unknown_currency_lines(costs).count() >= 1
