"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voyage_ledger.config import MISSING_TOKENS

# Characters removed by `strip`: ASCII white space, as Python's str.strip
# removes for the text these exports carry.
_WHITESPACE = " \t\n\r\f\u000b"
# The same characters as a Spark SQL string literal.
WHITESPACE_SQL = "' \\t\\n\\r\\u000C\\u000B'"
_TOKENS_SQL = ", ".join(f"'{t}'" for t in MISSING_TOKENS)

# Given a column name, the helpers build one SQL expression: a single call
# to the JVM instead of one per function, which keeps plan construction of
# wide staging projections cheap.  Column arguments take the Column path.


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def strip_sql(expr: str) -> str:
    return f"btrim({expr}, {WHITESPACE_SQL})"


def missing_sql(expr: str) -> str:
    return f"({expr} IS NULL OR lower({strip_sql(expr)}) IN ({_TOKENS_SQL}))"


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only spaces)."""
    if isinstance(c, str):
        return F.expr(strip_sql(quoted(c)))
    return F.btrim(c, F.lit(_WHITESPACE))


def is_missing(c: Column | str) -> Column:
    """True for NULL and for the missing-value tokens, compared trimmed and
    lower-cased; never NULL itself."""
    if isinstance(c, str):
        return F.expr(missing_sql(quoted(c)))
    return c.isNull() | F.lower(strip(c)).isin(*MISSING_TOKENS)


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, NULL when it is empty."""
    if isinstance(c, str):
        return F.expr(f"nullif({strip_sql(quoted(c))}, '')")
    s = strip(c)
    return F.when(s != "", s)


def fill_missing(c: Column | str, value: str) -> Column:
    """Trimmed text, or `value` when the text is missing."""
    if isinstance(c, str):
        q = quoted(c)
        lit = "'" + value.replace("'", "''") + "'"
        return F.expr(f"CASE WHEN {missing_sql(q)} THEN {lit} ELSE {strip_sql(q)} END")
    return F.when(is_missing(c), F.lit(value)).otherwise(strip(c))
