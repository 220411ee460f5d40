"""Property tests: random dirty text through the parsing rules in Spark,
against a plain-Python statement of each rule."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from voyage_ledger.functions import is_missing, parse_date, parse_number

WS = " \t\n\r\f\v"
TOKENS = {"", "na", "n/a", "null", "none"}
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def py_missing(s):
    return s is None or s.strip(WS).lower() in TOKENS


def py_number(s):
    if py_missing(s):
        return None
    t = s.replace(",", "").strip(WS)
    return float(t) if re.fullmatch(DECIMAL, t) else None


def py_date(s):
    if s is None:
        return None
    head = s.strip(WS)[:10]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head):
        return None
    try:
        return dt.date.fromisoformat(head)
    except ValueError:
        return None


number_text = st.one_of(
    st.none(),
    st.sampled_from(["", " NA ", "n/a", "NULL", "None", "nan", "inf", "TBD", "$5", "1_000", "0x1p3", "12d"]),
    st.text(alphabet="0123456789.,-+eE \t", max_size=12),
    st.builds(lambda x, pad: f"{pad}{x:,.2f}{pad}", st.floats(-1e9, 1e9, allow_nan=False), st.sampled_from(["", " ", "\t"])),
)
date_text = st.one_of(
    st.none(),
    st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)).map(lambda d: d.isoformat()),
    st.builds(lambda d, tail: d.isoformat() + tail, st.dates(), st.sampled_from([" 00:00:00", "T10:00", "x", ""])),
    st.text(alphabet="0123456789- :T", max_size=14),
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(number_text, min_size=1, max_size=40))
def test_number_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [(r[0], r[1]) for r in df.select(parse_number("x"), is_missing("x")).collect()]
    assert got == [(py_number(v), py_missing(v)) for v in values]


@SETTINGS
@given(st.lists(date_text, min_size=1, max_size=40))
def test_date_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    assert [r[0] for r in df.select(parse_date(F.col("x"))).collect()] == [py_date(v) for v in values]
