"""Two hand-worked voyages through cleaning, linkage, the leg fact, the P&L
and every report.  All names and amounts are invented for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voyage_ledger.operators import reports
from voyage_ledger.plans.workbench import Workbench

from conftest import raw_tables, rows_by

D = dt.date


def _voyage(**kw):
    base = dict(vessel_type="VLCC", laycan_start="2023-03-01", laycan_end="2023-03-12")
    base.update(kw)
    return base


def _sheet(workbook, sheet, rows):
    return [dict(workbook=workbook, sheet=sheet, row_no=i + 1, cells=cells) for i, cells in enumerate(rows)]


@pytest.fixture(scope="module")
def bench(spark):
    raw = raw_tables(
        spark,
        vessels=[
            dict(imo_number="9000001", vessel_name="Nord Apex ", scrubber_fitted="Y", row_no=1),
            dict(imo_number="9000002", vessel_name="Nord Star", scrubber_fitted="N", row_no=2),
        ],
        voyages=[
            _voyage(voyage_id="V000001", imo_number="9000001", vessel_name="Nord Apex", cp_date="2023-03-01",
                    actual_load_date="2023-03-10", actual_discharge_date="2023-03-30", load_port="Bonny",
                    load_country="Nigeria", load_region="WAF", discharge_port="Rotterdam",
                    discharge_country="Netherlands", discharge_region="NWE", cargo_grade="Bonny Light",
                    cargo_qty_mt="100000", charterer="Acme", sts_transfer="N", ballast_origin="Rotterdam",
                    laden_days="20", ballast_days="5", row_no=1),
            _voyage(voyage_id="V000002", imo_number="9000002", vessel_name="Nord Star", cp_date="2023-03-15",
                    actual_load_date="2023-04-01", actual_discharge_date="2023-04-11", load_port="Basrah",
                    load_country="Iraq", load_region="MEG", discharge_port="", discharge_country=" NA ",
                    discharge_region=None, cargo_grade="Basrah Light", cargo_qty_mt="130,000",
                    charterer="Borealis", sts_transfer="Y", ballast_origin="Fujairah", laden_days="10",
                    ballast_days="2.5", row_no=2),
        ],
        freight_invoices=[
            dict(invoice_id="INV1", voyage_id="V000001", imo_number="9000001", worldscale_points="100",
                 flat_rate_usd_per_mt="15", gross_freight_usd="1,500,000", currency="USD",
                 invoice_date="2023-04-02", payment_date="2023-04-20"),
            dict(invoice_id="INV2", voyage_id="V000002", imo_number="9000002", worldscale_points="125",
                 flat_rate_usd_per_mt="8", gross_freight_usd="1300000", currency="usd", invoice_date="2023-04-12"),
        ],
        port_costs=[
            dict(port_call_id="PC1", voyage_id="V000001", port="Bonny", port_type="Load", agency_fee="1000",
                 pilotage="2000", towage="3000", port_dues="4000", mooring="10000", canal_transit="0", currency="USD"),
            dict(port_call_id="PC2", voyage_id="V000001", port="Rotterdam", port_type="DISCHARGE", agency_fee="2000",
                 pilotage="4000", towage="6000", port_dues="8000", mooring="10000", canal_transit="10000",
                 currency=" eur "),
            dict(port_call_id="PC3", voyage_id="V000002", port="Basrah", port_type="load", agency_fee="20000",
                 pilotage="20000", towage="20000", port_dues="20000", mooring="20000", canal_transit="",
                 currency="AED"),
            dict(port_call_id="PC4", voyage_id="V000002", port="n/a", port_type="discharge", agency_fee="2000",
                 pilotage="2000", towage="2000", port_dues="2000", mooring="2000", canal_transit="0", currency="SGD"),
        ],
        bunker_stems=[
            dict(stem_id="S1", voyage_id="V000001", imo_number="9000001", bunker_port="Rotterdam", grade="HSFO",
                 total_cost_usd="300000", stem_date="2023-03-09"),
            dict(stem_id="S2", voyage_id="V000001", imo_number="9000001", bunker_port="Rotterdam", grade="MGO",
                 total_cost_usd="100000", stem_date="2023-03-09"),
            dict(stem_id="S3", voyage_id="V000002", imo_number="9000002", bunker_port="Fujairah", grade="VLSFO",
                 total_cost_usd="250000", stem_date="2023-03-30"),
        ],
        laytime_statements=[
            dict(laytime_id="L1", voyage_id="V000001", imo_number="9000001", nor_tendered="2023-03-10 06:00",
                 net_hours="-24", amount_usd="30000", disputed="N"),
            dict(laytime_id="L2", voyage_id="V000002", imo_number="9000002", nor_tendered="2023-04-11T08:00:00",
                 net_hours="12", amount_usd="", disputed="Y"),
        ],
        tracker_rows=(
            _sheet("tracker.xlsx", "Open Positions", [
                ["Open positions"],
                ["Vessel", "Voy Ref (ERP)", "Charterer", "Load Port", "Disch Port", "Grade", "Qty (MT)",
                 "WS Rate", "Est. TCE ($/d)", "Status", "Notes / Internal Ref"],
                ["N.Apex", None, "Acme", "Bonny", "Rotterdam", None, "101,000", None, "39000", "Fixed", ""],
                ["STR", " ", "Borealis", "Basrah", None, "", None, None, "70000", "Fixed"],
            ])
            + _sheet("tracker.xlsx", "Demurrage Claims", [
                ["Voy Ref", "Vessel", "Counterparty", "Type", "Claimed (USD)", "Agreed (USD)", "Status",
                 "Days Outstanding"],
                ["V000002", "Nord Star", "Borealis", "Despatch", "10,000", None, "Open", "12"],
            ])
        ),
    )
    return Workbench(spark, raw=raw)


def test_cleaning_and_linkage(bench):
    v = rows_by(bench.stage_voyages, "voyage_id")
    assert (v["V000002"]["discharge_port"], v["V000002"]["discharge_country"], v["V000002"]["discharge_region"]) == (
        "STS", "STS", "STS")
    assert v["V000002"]["cargo_qty_mt"] == 130000.0
    lay = rows_by(bench.impute_laytime, "laytime_id")
    assert lay["L2"]["amount_usd"] == 7200.0 and lay["L2"]["imputed"]
    assert lay["L1"]["amount_usd"] == 30000.0 and not lay["L1"]["imputed"]
    links = {r["row_no"]: r for r in bench.link_positions.collect()}
    assert links[3]["top_score"] == 90 and links[3]["voy_ref"] == "V000001"
    assert links[4]["top_score"] == 80 and links[4]["voy_ref"] is None
    pos = {r["row_no"]: r for r in bench.backfill_positions.collect()}
    assert pos[3]["vessel"] == "Nord Apex" and pos[3]["imo_number"] == "9000001"
    assert pos[3]["grade"] == "Bonny Light" and pos[3]["ws_rate"] == 100.0 and pos[3]["qty_mt"] == 101000.0
    assert pos[4]["vessel"] == "Nord Star" and pos[4]["disch_port"] == "STS"
    assert rows_by(bench.estimated_tce, "voy_ref") == {"V000001": {"voy_ref": "V000001", "est_tce": 39000.0}}


def test_ports(bench):
    ports = [(r.port_id, r.port_name, r.country, r.is_virtual_port) for r in bench.dim_port.orderBy("port_id").collect()]
    assert ports == [
        (1, "Basrah", None, False), (2, "Basrah", "Iraq", False), (3, "Bonny", None, False),
        (4, "Bonny", "Nigeria", False), (5, "Fujairah", None, False), (6, "Rotterdam", None, False),
        (7, "Rotterdam", "Netherlands", False), (8, "STS", None, False), (9, "STS", "STS", True),
    ]


def test_legs(bench):
    legs = {r.leg_id: r for r in bench.voyage_legs.collect()}
    expected = {
        1: ("V000001-L", 4, 7, D(2023, 3, 10), D(2023, 3, 30), 20, 1200000, 320000, 32100, 10700, None, 41860, 39000),
        2: ("V000001-B", 6, 4, D(2023, 3, 5), D(2023, 3, 10), 5, 300000, 80000, 20000, 0, 30000, 34000, 39000),
        3: ("V000002-L", 2, 9, D(2023, 4, 1), D(2023, 4, 11), 10, 1040000, 200000, 7400, 0, -7200, 83980, None),
        4: ("V000002-B", 5, 2, D(2023, 3, 30), D(2023, 4, 1), 2.5, 260000, 50000, 27000, 0, None, 73200, None),
    }
    assert set(legs) == set(expected)
    for leg_id, exp in expected.items():
        r = legs[leg_id]
        got = (r.voyage_id, r.origin_port_id, r.destination_port_id, r.start_date, r.end_date, r.leg_days,
               r.allocated_freight_usd, r.bunker_cost_usd, r.port_cost_usd, r.canal_transit_usd,
               r.demurrage_cost_usd, r.tce, r.est_tce)
        for g, e in zip(got, exp):
            if isinstance(e, (int, float)) and not isinstance(e, bool) and e is not None:
                assert g == pytest.approx(e, abs=0.005), (leg_id, got, exp)
            else:
                assert g == e, (leg_id, got, exp)


def test_pnl(bench):
    pnl = rows_by(bench.voyage_pnl, "voyage_id")
    for vid, (rev, cost, net, tce) in {"V000001": (1500000, 492800, 1007200, 40288),
                                       "V000002": (1300000, 277200, 1022800, 81824)}.items():
        r = pnl[vid]
        assert (r["gross_freight_revenue_usd"], r["total_voyage_cost_usd"], r["net_voyage_result_usd"],
                r["tce_usd"]) == pytest.approx((rev, cost, net, tce), abs=0.005)
    assert pnl["V000001"]["scrubber_flag"] is True and pnl["V000002"]["dispute_flag"] is True


def _approx_rows(df, key, cols):
    return {r[key]: tuple(round(r[c], 2) if isinstance(r[c], float) else r[c] for c in cols) for r in df.collect()}


def test_reports(bench):
    sel = reports.filter_voyages(bench.voyage_star_full)
    trend = {(r.grain, r.period): r.mean_tce for r in reports.tce_trend(sel).collect()}
    assert trend[("month", "2023-03")] == pytest.approx(61056)
    assert ("day", "2023-03-01") not in trend
    assert _approx_rows(reports.vessel_pnl(sel), "vessel_name",
                        ["gross_freight_usd", "demurrage_outcome_usd", "other_costs_usd"]) == {
        "Nord Apex": (1500000, -30000, -462800), "Nord Star": (1300000, 7200, -284400)}
    assert _approx_rows(reports.tce_by_cargo(sel), "cargo_grade", ["mean_tce", "voyages"]) == {
        "Basrah Light": (81824, 1), "Bonny Light": (40288, 1)}
    assert [(r.route, round(r.total_net_usd, 2), r.voyage_count) for r in reports.top_routes(sel).collect()] == [
        ("Basrah to STS", 1022800, 1), ("Bonny to Rotterdam", 1007200, 1)]
    assert [(r.view, r.charterer_name, round(r.exposure_usd, 2)) for r in reports.demurrage_exposure(sel).collect()] == [
        ("all", "Borealis", 7200), ("all", "Acme", -30000), ("disputed", "Borealis", 7200)]
    assert _approx_rows(reports.bunker_by_scrubber(sel), "scrubber", ["mean_bunker_usd", "total_bunker_usd"]) == {
        "Yes": (400000, 400000), "No": (250000, 250000)}
    assert _approx_rows(reports.market_context(sel), "month", ["mean_ws_points", "mean_flat_rate"]) == {
        "2023-03": (112.5, 11.5)}


def test_daily_trend_window(bench):
    sel = reports.Selection(start=D(2023, 3, 1), end=D(2023, 6, 9))
    rows = reports.tce_trend(reports.filter_voyages(bench.voyage_star_full, sel), sel).collect()
    assert {(r.grain, r.period) for r in rows if r.grain == "day"} == {("day", "2023-03-01"), ("day", "2023-03-15")}
    sel = reports.Selection(start=D(2023, 3, 1), end=D(2023, 6, 10))
    rows = reports.tce_trend(reports.filter_voyages(bench.voyage_star_full, sel), sel).collect()
    assert not [r for r in rows if r.grain == "day"]


def test_checks_pass(bench):
    from voyage_ledger.operators import quality

    assert quality.reconcile_freight(bench.voyage_legs, bench.stage_invoices).count() == 0
    assert quality.reconcile_bunker(bench.voyage_legs, bench.stage_bunker_stems).count() == 0
    shape = {r.check: r.passed for r in quality.check_leg_shape(bench.voyage_legs, bench.enrich_voyages).collect()}
    assert shape == {"leg_count": True, "leg_suffix": True}
    port = {r.measure: r.passed for r in
            quality.reconcile_port_canal(bench.voyage_legs, bench.usd_port_lines, bench.enrich_voyages).collect()}
    assert port == {"port_fees": True, "canal": True}
    assert bench.voyage_legs.filter(F.col("demurrage_cost_usd").isNotNull()).count() == 2
