"""Ageing, roll-up and scorecard reports against values worked out by hand."""

import datetime as dt

from voyage_ledger.operators.analytics import (
    charterer_scorecard,
    claims_aging,
    flat_rate_check,
    invoice_aging,
    pnl_rollup,
)


def day(text):
    return dt.date.fromisoformat(text) if text else None


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_pnl_rollup(spark):
    pnl = spark.createDataFrame(
        [("North", day("2024-01-10"), 100.0, 40.0, 60.0, 10.0), ("North", day("2024-02-10"), 200.0, 80.0, 120.0, 30.0),
         ("North", day("2024-04-01"), 50.0, 70.0, -20.0, 0.0), (None, None, 90.0, 0.0, 90.0, 10.0)],
        "load_region string, cp_date date, gross_freight_revenue_usd double, total_voyage_cost_usd double, "
        "net_voyage_result_usd double, leg_days_total double")
    assert rows(pnl_rollup(pnl)) == sorted([
        ("quarter", "North", 2024, 1, 2, 300.0, 120.0, 180.0, 4.5),
        ("quarter", "North", 2024, 2, 1, 50.0, 70.0, -20.0, None),
        ("quarter", None, None, None, 1, 90.0, 0.0, 90.0, 9.0),
        ("year", "North", 2024, None, 3, 350.0, 190.0, 160.0, 4.0),
        ("year", None, None, None, 1, 90.0, 0.0, 90.0, 9.0),
        ("region", "North", None, None, 3, 350.0, 190.0, 160.0, 4.0),
        ("region", None, None, None, 1, 90.0, 0.0, 90.0, 9.0),
        ("total", None, None, None, 4, 440.0, 190.0, 250.0, 5.0)], key=str)


def test_charterer_scorecard(spark):
    star = spark.createDataFrame(
        [("V1", "Alfa", 100.0, 10.0, 5.0, True), ("V2", "Alfa", 300.0, None, None, None),
         ("V3", "Beta", 50.0, -4.0, -7.0, False), ("V4", "Alfa", 0.0, 20.0, 1.0, False)],
        "voyage_id string, charterer_name string, gross_freight_revenue_usd double, tce_usd double, sum_dem double, "
        "dispute_flag boolean")
    invoices = spark.createDataFrame(
        [("V1", day("2024-01-01"), day("2024-01-11")), ("V1", day("2024-01-01"), day("2024-01-03")),
         ("V2", day("2024-02-01"), day("2024-02-04")), ("V3", day("2024-02-01"), None)],
        "voyage_id string, invoice_date date, payment_date date")
    assert rows(charterer_scorecard(star, invoices)) == [
        ("Alfa", 3, 400.0, 15.0, 6.0, 1 / 3, 5.0), ("Beta", 1, 50.0, -4.0, -7.0, 0.0, None)]


def test_invoice_aging(spark):
    """Ages of 0, 30, 31, 180 and 181 days, and four invoices that are not outstanding."""
    invoices = spark.createDataFrame(
        [(" Alfa", None, day("2025-01-31"), None, 100.0), ("Alfa ", "Unpaid", day("2025-01-01"), None, 50.0),
         ("Alfa", "overdue", day("2024-12-31"), None, 7.0), (None, "Unpaid", day("2024-08-04"), None, None),
         (None, "Unpaid", day("2024-08-03"), None, 9.0), ("Alfa", " PAID ", day("2024-12-31"), None, 7.0),
         ("Alfa", "Unpaid", day("2025-02-01"), None, 7.0), ("Alfa", "Unpaid", None, None, 7.0),
         ("Alfa", "Unpaid", day("2024-12-31"), day("2025-01-05"), 7.0)],
        "charterer string, payment_status string, invoice_date date, payment_date date, gross_freight_usd double")
    assert rows(invoice_aging(invoices, day("2025-01-31"))) == sorted([
        ("Alfa", "0-30", 2, 150.0), ("Alfa", "31-60", 1, 7.0), (None, "91-180", 1, 0.0), (None, ">180", 1, 9.0)], key=str)


def test_claims_aging(spark):
    """The latest row of a voyage counts; settled claims and rows without a voyage do not."""
    claims = spark.createDataFrame(
        [("V1", "a", 2, "Gulf", 100.0, "Open", 10), ("V1", "b", 1, " Gulf ", 80.0, "open", 31),
         ("V2", "a", 3, "Gulf", 5.0, None, 90), ("V3", "a", 4, "Gulf", 9.0, " Settled ", 10),
         ("V4", "a", 5, None, None, "Disputed", None), ("V5", "a", 6, "Gulf", 20.0, "open", 181),
         (None, "a", 7, "Gulf", 1000.0, "open", 5)],
        "voy_ref string, workbook string, row_no long, counterparty string, claimed_usd double, status string, "
        "days_outstanding int")
    assert rows(claims_aging(claims)) == sorted([
        ("Gulf", "31-90", 2, 85.0), ("Gulf", ">180", 1, 20.0), (None, "unknown", 1, 0.0)], key=str)


def test_flat_rate_check(spark):
    voyages = spark.createDataFrame(
        [("V1", "A", "B", day("2024-03-05")), ("V2", "A", "STS", day("2024-03-05")), ("V3", "A", "B", day("2024-04-01"))],
        "voyage_id string, load_port string, discharge_port string, cp_date date")
    rates = spark.createDataFrame(
        [("A", "B", "2024-03", 10.0), ("A", "B", "2024-03", 10.0), ("A", "STS", "2024-03", 5.0), ("A", "STS", "2024-03", 6.0)],
        "load_port string, discharge_port string, month string, flat_rate_usd_per_mt double")
    invoices = spark.createDataFrame(
        [("I1", "V1", 10.004), ("I2", "V1", 10.02), ("I3", "V1", None), ("I4", "V2", 5.0), ("I5", "V3", 10.0), ("I6", "V9", 1.0)],
        "invoice_id string, voyage_id string, flat_rate_usd_per_mt double")
    assert rows(flat_rate_check(invoices, voyages, rates)) == [
        ("I1", "V1", 10.004, 10.0, "match"), ("I2", "V1", 10.02, 10.0, "mismatch"), ("I3", "V1", None, 10.0, "no_invoice_rate"),
        ("I4", "V2", 5.0, None, "ambiguous"), ("I5", "V3", 10.0, None, "no_rate")]
