"""Parsing of exported text into numbers, dates, times and flags.

Every parser is total: text it cannot read gives NULL rather than an error,
which keeps ANSI mode from failing a whole job on one bad cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voyage_ledger.functions.text import _col, is_missing, missing_sql, quoted, strip, strip_sql

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.  Rejects Spark-only forms such as `12d` or `0x1p3` and
# words such as `nan` or `inf`.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_MINUTES = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})$"
_SECONDS = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def _sql_regex(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\") + "'"


def parse_number(c: Column | str) -> Column:
    """Missing gives NULL; otherwise every comma is removed and the trimmed
    rest is read as a decimal number, else NULL."""
    if isinstance(c, str):
        q = quoted(c)
        s = strip_sql(f"regexp_replace({q}, ',', '')")
        return F.expr(f"CASE WHEN NOT {missing_sql(q)} AND {s} RLIKE {_sql_regex(_DECIMAL)} "
                      f"THEN try_cast({s} AS DOUBLE) END")
    col = _col(c)
    s = strip(F.regexp_replace(col, ",", ""))
    return F.when(~is_missing(col) & s.rlike(_DECIMAL), s.try_cast("double"))


def parse_whole_number(c: Column | str) -> Column:
    """As `parse_number`, but NULL unless the number is whole; an int."""
    x = parse_number(c)
    return F.when((x == F.floor(x)) & (F.abs(x) < 2**31), x.cast("long").cast("int"))


def parse_date(c: Column | str) -> Column:
    """The first ten characters of the trimmed text as yyyy-MM-dd, else NULL."""
    if isinstance(c, str):
        head = f"substring({strip_sql(quoted(c))}, 1, 10)"
        return F.expr(f"CASE WHEN {head} RLIKE {_sql_regex(_DATE)} THEN try_to_date({head}, 'yyyy-MM-dd') END")
    head = F.substring(strip(c), 1, 10)
    return F.when(head.rlike(_DATE), F.try_to_date(head, "yyyy-MM-dd"))


def parse_flag(c: Column | str) -> Column:
    """True only when the trimmed text is exactly `Y`; NULL is false."""
    if isinstance(c, str):
        return F.expr(f"coalesce({strip_sql(quoted(c))} = 'Y', false)")
    return F.coalesce(strip(c) == "Y", F.lit(False))


def parse_local_time(c: Column | str) -> Column:
    """A zone-less local time such as a notice of readiness.

    The trimmed text has `T` replaced by a space.  With at least 19
    characters and a `:` as the 17th, the first 19 are read as
    yyyy-MM-dd HH:mm:ss, otherwise the first 16 as yyyy-MM-dd HH:mm.
    Anything after (a `Z`, an offset) is ignored; unreadable text is NULL.
    """
    s = F.regexp_replace(strip(c), "T", " ")
    with_seconds = (F.length(s) >= 19) & (F.substring(s, 17, 1) == ":")
    head = F.when(with_seconds, F.substring(s, 1, 19)).otherwise(F.substring(s, 1, 16))
    shaped = F.when(with_seconds, head.rlike(_SECONDS)).otherwise(head.rlike(_MINUTES))

    def part(i: int) -> Column:
        return F.regexp_extract(head, _SECONDS, i)

    def mpart(i: int) -> Column:
        return F.regexp_extract(head, _MINUTES, i)

    ts_seconds = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), part(6).cast("decimal(8,6)"),
    )
    ts_minutes = F.try_make_timestamp_ntz(
        mpart(1).cast("int"), mpart(2).cast("int"), mpart(3).cast("int"),
        mpart(4).cast("int"), mpart(5).cast("int"), F.lit(0).cast("decimal(8,6)"),
    )
    return F.when(shaped, F.when(with_seconds, ts_seconds).otherwise(ts_minutes))
