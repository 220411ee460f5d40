"""Column expressions shared by the operators: text clean-up, number, date,
time and flag parsing, vessel-name normalisation and currency conversion.

They return `Column`s built from built-in Spark functions, so they stay inside
whole-stage code generation.
"""

from voyage_ledger.functions.text import strip, is_missing, blank_to_null, fill_missing
from voyage_ledger.functions.parse import parse_number, parse_date, parse_flag, parse_local_time, parse_whole_number
from voyage_ledger.functions.vessels import canonical_vessel_name, title_words
from voyage_ledger.functions.money import usd_rate

__all__ = [
    "strip",
    "is_missing",
    "blank_to_null",
    "fill_missing",
    "parse_number",
    "parse_whole_number",
    "parse_date",
    "parse_flag",
    "parse_local_time",
    "canonical_vessel_name",
    "title_words",
    "usd_rate",
]
