"""Mentions, accruals, congestion, fuel prices, leakage and spellings against
plain computations over the same staged rows."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from voyage_ledger.operators.accruals import monthly_accruals
from voyage_ledger.operators.mentions import broker_mentions
from voyage_ledger.operators.names import misspelt_names
from voyage_ledger.operators.ports import port_congestion
from voyage_ledger.plans import catalog


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def plain_mentions(messages, things):
    """Every thing searched for in every message, one by one."""
    found = defaultdict(lambda: (False, False))
    for m in messages:
        for kind, value in things:
            hits = []
            for text in (m["subject"], m["body"]):
                places = [m.start() for m in re.finditer(f"(?={re.escape(value)})", text or "")]
                hits.append(any(not (text[i - 1 : i].isalnum() or text[i + len(value) : i + len(value) + 1].isalnum()) for i in places))
            if any(hits):
                old = found[m["message_id"], kind, value]
                found[m["message_id"], kind, value] = (old[0] or hits[0], old[1] or hits[1])
    return dict(found)


def test_overlapping_names_and_odd_characters(spark):
    """Names within names, regex characters, other scripts; made up for the test."""
    names = ["Nord Star", "Nord", "Nord Star II", "A.B", "(x)", "--", r"q\E", "Ёж", "star", "Star"]
    texts = ["Nord Star II, Nord", "NordStar nord star", "A.B AxB (x)", "a--b --", r"q\E q", "Ёж Ёжик 5Ёж", "Star\nNord Star", "", None]
    messages = [(f"f{i % 2}", i, f"m{i // 2}", t, texts[-1 - i]) for i, t in enumerate(texts)]
    columns = ["feed_file", "line_no", "message_id", "subject", "body"]
    voyages = spark.createDataFrame([("V1",), (None,), (" ",)], "voyage_id string")
    vessels = spark.createDataFrame([(n,) for n in [*names, *names, None, ""]], "vessel_name string")
    got = broker_mentions(spark.createDataFrame(messages, "feed_file string, line_no long, message_id string, subject string, "
                                                "body string"), voyages, vessels)
    expected = plain_mentions([dict(zip(columns, m)) for m in messages], [("vessel", n) for n in names])
    assert {(r.message_id, r.kind, r.value): (r.in_subject, r.in_body) for r in got.collect()} == expected


def test_mentions_equal_plain_search(spark, folder):
    wb = catalog.workbench(spark, folder)
    things = {("voyage", r.voyage_id) for r in wb.stage_voyages.collect()} | {
        ("vessel", r.vessel_name) for r in wb.stage_vessels.collect()}
    messages = [r.asDict() for r in catalog.read_broker_messages(spark, folder).collect()]
    got = {(r.message_id, r.kind, r.value): (r.in_subject, r.in_body) for r in catalog.broker_mentions(spark, folder).collect()}
    assert got == plain_mentions(messages, [t for t in things if t[1] and t[1].strip()])


def test_accruals_add_up_to_the_voyage_results(spark, folder):
    months = catalog.monthly_accruals(spark, folder).withColumn("cost", F.col("bunker_usd") + F.col("port_usd") + F.col("demurrage_usd"))
    totals = {r.voyage_id: r for r in months.groupBy("voyage_id").agg(F.sum("freight_usd").alias("freight"), F.sum("cost").alias("cost")).collect()}
    voyages = catalog.voyage_pnl(spark, folder).collect()
    assert set(totals) == {r.voyage_id for r in voyages}
    for v in voyages:
        assert totals[v.voyage_id].freight == pytest.approx(v.gross_freight_revenue_usd) if v.gross_freight_revenue_usd is not None \
            else totals[v.voyage_id].freight is None
        assert totals[v.voyage_id].cost == pytest.approx(v.total_voyage_cost_usd)


def test_accruals_by_days(spark):
    day = dt.date.fromisoformat
    legs = spark.createDataFrame([
        ("V1-L", day("2023-01-30"), day("2023-03-02"), 310.0, 31.0, 0.0, 31.0, None),
        ("V1-B", day("2023-01-30"), day("2023-01-30"), 10.0, 1.0, 2.0, 3.0, -4.0),
        ("V2-L", day("2023-12-31"), None, None, 1.0, 1.0, 1.0, 1.0),
    ], "voyage_id string, start_date date, end_date date, allocated_freight_usd double, bunker_cost_usd double, "
       "port_cost_usd double, canal_transit_usd double, demurrage_cost_usd double")
    got = {(r[0], r[1]): tuple(r)[2:] for r in monthly_accruals(legs).collect()}
    assert got == {("V1", "2023-01"): (30.0, 3.0, 7.0, -4.0), ("V1", "2023-02"): (280.0, 28.0, 28.0, 0.0),
                   ("V1", "2023-03"): (10.0, 1.0, 1.0, 0.0), ("V2", "2023-12"): (None, 1.0, 2.0, 1.0)}


def plain_congestion(stays):
    there = defaultdict(list)
    for port, imo, arrived, left in stays:
        day = arrived.date()
        while dt.datetime.combine(day, dt.time()) < left:
            there[port, day].append((imo, arrived, left))
            day += dt.timedelta(days=1)
    out = {}
    for (port, day), rows in there.items():
        midnight = dt.datetime.combine(day, dt.time())
        moments = [max(a, midnight) for _, a, _ in rows]
        peak = max(len({imo for imo, a, b in rows if a <= t < b}) for t in moments)
        out[port, day] = (len({imo for imo, _, _ in rows}), peak)
    return out


def test_congestion_of_touching_and_overlapping_stays(spark):
    t = dt.datetime.fromisoformat
    stays = [("P", "1", t("2023-01-01T10:00"), t("2023-01-03T00:00")), ("P", "2", t("2023-01-01T08:00"), t("2023-01-01T10:00")),
             ("P", "1", t("2023-01-01T11:00"), t("2023-01-01T12:00")), ("P", "3", t("2023-01-02T23:00"), t("2023-01-03T01:00")),
             ("Q", "1", t("2023-01-01T00:00"), t("2023-01-01T00:01"))]
    table = spark.createDataFrame(stays, "port string, imo_number string, arrived timestamp_ntz, left timestamp_ntz")
    assert {(r.port, r.day): (r.vessels, r.peak_vessels) for r in port_congestion(table).collect()} == plain_congestion(stays)


def test_congestion_equals_plain_count(spark, folder):
    wb = catalog.workbench(spark, folder)
    voyages = {r.voyage_id: r for r in wb.stage_voyages.collect()}
    stays = []
    for s in wb.stage_laytime.collect():
        v = voyages.get(s.voyage_id)
        if v is None or s.nor_tendered is None or s.commencement is None or s.used_hours is None:
            continue
        left = s.commencement + dt.timedelta(seconds=int(s.used_hours * 3600 + 0.5))
        port = v.load_port if s.nor_tendered.date() == v.actual_load_date else v.discharge_port
        if left > s.nor_tendered and port not in (None, "", "STS"):
            stays.append((port, v.imo_number, s.nor_tendered, left))
    got = {(r.port, r.day): (r.vessels, r.peak_vessels) for r in catalog.port_congestion(spark, folder).collect()}
    assert got == plain_congestion(stays)


def test_price_moves_equal_plain_lookup(spark, folder):
    stems = [r for r in catalog.stage_bunker_stems(spark, folder).distinct().collect()
             if r.stem_date and r.price_usd_per_mt is not None and r.grade and r.bunker_port]
    expected = []
    for s in stems:
        earlier = [e for e in stems if (e.bunker_port, e.grade) == (s.bunker_port, s.grade) and e.stem_date < s.stem_date]
        last = max((e.stem_date for e in earlier), default=None)
        prices = [e.price_usd_per_mt for e in earlier if e.stem_date == last]
        price = sum(prices) / len(prices) if prices else None
        extra = None if price is None or s.quantity_mt is None else (s.price_usd_per_mt - price) * s.quantity_mt
        expected.append((s.stem_id, last, price and round(price, 6), None if extra is None else round(extra, 3)))
    got = [(r[0], r[1], r[2] and round(r[2], 6), None if r[3] is None else round(r[3], 3))
           for r in catalog.bunker_price_moves(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_leakage_equals_plain_sums(spark, folder):
    claims = {r.voy_ref: r for r in catalog.latest_claim(spark, folder).collect()}
    checked = {r.invoice_id: r for r in catalog.freight_arithmetic_check(spark, folder).collect()}
    last = {}
    for i in catalog.stage_invoices(spark, folder).collect():
        last[i.voyage_id] = max(last.get(i.voyage_id, ""), i.invoice_id)
    expected = set()
    for v in catalog.stage_voyages(spark, folder).collect():
        check, claim = checked.get(last.get(v.voyage_id)), claims.get(v.voyage_id)
        under = max(0.0, check.expected_usd - check.gross_usd) if check and check.flagged else 0.0
        known = claim and claim.claimed_usd is not None and claim.agreed_usd is not None
        conceded = max(0.0, claim.claimed_usd - claim.agreed_usd) if known else 0.0
        if v.voyage_id not in last or under + conceded > 0:
            expected.add((v.voyage_id, v.voyage_id in last, round(under, 4), round(conceded, 4), round(under + conceded, 4)))
    got = catalog.revenue_leakage(spark, folder).collect()
    assert {(r[0], r[1], *(round(x, 4) for x in tuple(r)[2:])) for r in got} == expected and len(got) == len(expected)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        row, old = [i], row
        for j, y in enumerate(b, start=1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_spellings_equal_all_pairs(spark, folder):
    wb = catalog.workbench(spark, folder)
    made_up = ["Rotterdam", "rotterdam", "Roterdam", "Rotterdamm", "Rottredam", "Oslo", "Olso", "A", "b", "", None, "Ñandú", "ñandu", "XYZ"]
    names = [r.load_port for r in wb.stage_voyages.collect()] + made_up + ["Oslo "]
    uses = Counter(n.strip() for n in names if n and n.strip())
    expected = {(a, b, edits(a.lower(), b.lower()), uses[a], uses[b]) for a in uses for b in uses
                if a < b and edits(a.lower(), b.lower()) <= 2}
    got = misspelt_names(spark.createDataFrame([("port", n) for n in names], "kind string, name string")).collect()
    assert {tuple(r)[1:] for r in got} == expected and len(got) == len(expected)
    assert {r.kind for r in catalog.misspelt_names(spark, folder).collect()} <= {"port", "charterer"}


def test_voyage_file_equals_plain_list(spark, folder):
    wb = catalog.workbench(spark, folder)
    tables = [(wb.stage_voyages, "voyage_id", ["cp_date", "laycan_start", "laycan_end", "actual_load_date", "actual_discharge_date"]),
              (wb.stage_invoices, "invoice_id", ["invoice_date", "payment_date"]),
              (wb.stage_laytime, "laytime_id", ["nor_tendered", "commencement"]),
              (wb.stage_bunker_stems, "stem_id", ["stem_date"]), (wb.stage_port_costs, "port_call_id", ["call_date"])]
    events = defaultdict(set)
    known = {r.voyage_id: r for r in wb.stage_voyages.collect()}
    for table, ref, dates in tables:
        for r in table.collect():
            for d in dates:
                if r[d] is not None and r.voyage_id in known:
                    events[r.voyage_id].add((r[d].date() if isinstance(r[d], dt.datetime) else r[d], d, r[ref]))
    for v in known.values():
        if v.actual_load_date is not None and v.ballast_days is not None:
            events[v.voyage_id].add((v.actual_load_date - dt.timedelta(days=int(v.ballast_days)), "ballast_start", v.voyage_id))
    got = defaultdict(list)
    mentioned = defaultdict(set)
    for r in catalog.voyage_file(spark, folder).orderBy("voyage_id", "event_no").collect():
        got[r.voyage_id].append((r.event_date, r.event, r.ref))
        assert r.event_no == len(got[r.voyage_id])
        if r.event == "message":
            mentioned[r.voyage_id].add(r.ref)
    assert {v: [e for e in rows if e[1] != "message"] for v, rows in got.items() if {e[1] for e in rows} != {"message"}} == {
        v: sorted(rows) for v, rows in events.items()}
    assert all(rows == sorted(rows) for rows in got.values()) and mentioned
