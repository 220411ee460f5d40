"""Currency conversion to US dollars at static rates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from voyage_ledger.config import FX_RATES_TO_USD
from voyage_ledger.functions.text import _col, strip

# Exact decimal types: amounts are read as decimal(28, 6) and rates as
# decimal(9, 6), so a product is exact before it is turned into a double.
AMOUNT_DECIMAL = "decimal(28,6)"
RATE_DECIMAL = "decimal(9,6)"


def currency_code(c: Column | str) -> Column:
    """Trimmed, upper-cased currency code."""
    return F.upper(strip(_col(c)))


def usd_rate(c: Column | str, rates: Mapping[str, str] = FX_RATES_TO_USD) -> Column:
    """Rate of a currency code as an exact decimal; NULL for an unknown code.

    The rate table is a handful of literals, so it becomes a CASE expression
    evaluated in generated code instead of a join.
    """
    code = currency_code(c)
    expr = None
    for cur, rate in rates.items():
        cond = code == cur
        val = F.lit(rate).cast(RATE_DECIMAL)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr
