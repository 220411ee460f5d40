import datetime as dt

import pytest
from pyspark.sql import functions as F

from voyage_ledger.functions import (
    canonical_vessel_name, is_missing, parse_date, parse_flag, parse_local_time, parse_number, usd_rate,
)


def _eval(spark, expr_fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("x"))).collect()]


def test_missing_tokens(spark):
    got = _eval(spark, is_missing, ["", " NA ", "N/A", "Null", "none", None, "0", "-", "nan"])
    assert got == [True] * 6 + [False] * 3


def test_numbers(spark):
    got = _eval(spark, parse_number, ["1,234.5", "1,5", "1e3", "$5", "(5)", "12d", " -2.5E-1 ", "nan", "inf", "NA", None])
    assert got == [1234.5, 15.0, 1000.0, None, None, None, -0.25, None, None, None, None]


def test_dates(spark):
    got = _eval(spark, parse_date, ["2023-03-01", "2023-03-01 00:00:00", " 2023-3-1", "2023-02-30", "", None])
    assert got == [dt.date(2023, 3, 1), dt.date(2023, 3, 1), None, None, None, None]


def test_flags(spark):
    assert _eval(spark, parse_flag, ["Y", " Y ", "y", "Yes", "", None, "N"]) == [True, True, False, False, False, False, False]


def test_local_times(spark):
    got = _eval(spark, parse_local_time, [
        "2023-03-10 06:00", "2023-04-11T08:00:00", "2023-04-11 08:00:30", "2023-04-11T08:00:00Z",
        "2023-04-11T08:00:00+04:00", "2023-02-30 10:00", "TBD", None,
    ])
    assert got == [
        dt.datetime(2023, 3, 10, 6, 0), dt.datetime(2023, 4, 11, 8, 0), dt.datetime(2023, 4, 11, 8, 0, 30),
        dt.datetime(2023, 4, 11, 8, 0), dt.datetime(2023, 4, 11, 8, 0), None, None, None,
    ]


@pytest.mark.parametrize("raw,expected", [
    ("N.Apex", "Nord Apex"), ("n - apex", "Nord Apex"), ("NORD APEX", "Nord Apex"), ("NordApex", "Nord Apex"),
    ("NDAPEX", "Nord Apex"), ("Nd Apex", "Nord Apex"), ("APX", "Nord Apex"), ("apex", "Nord Apex"),
    ("S T R", "Nord Star"), ("NORD_STAR", "Nord Star"), ("Merdian", "Nord Meridian"),
    ("NordSeaHawk", "Nord Sea Hawk"), ("N.SeaHawk", "Nord Seahawk"), ("Nord Merdian", "Nord Merdian"),
    ("str", "Nord Str"), ("Nord", "Nord Nord"), ("Nordic", "Nord Ic"), ("Nord-Apex", "Nord -apex"),
    ("  ", ""), (None, None),
])
def test_vessel_names(spark, raw, expected):
    assert _eval(spark, canonical_vessel_name, [raw]) == [expected]


def test_usd_rates(spark):
    df = spark.createDataFrame([(" eur ",), ("GBP",), ("",), ("sgd",)], "c string")
    got = [r[0] for r in df.select(usd_rate("c").cast("double")).collect()]
    assert got == [1.07, None, None, 0.74]
