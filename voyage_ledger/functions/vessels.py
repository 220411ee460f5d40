"""Canonical fleet names for vessel spellings found in the commercial tracker."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from voyage_ledger.config import FLEET_PREFIX, VESSEL_ABBREVIATIONS
from voyage_ledger.functions.text import _col, strip


def title_words(c: Column) -> Column:
    """Split at runs of white space or `_`, capitalise each word (first
    character upper, the rest lower) and join with single spaces."""
    return F.initcap(F.btrim(F.regexp_replace(c, r"[\s_]+", " "), F.lit(" ")))


def canonical_vessel_name(
    c: Column | str,
    prefix: str = FLEET_PREFIX,
    abbreviations: Mapping[str, str] = VESSEL_ABBREVIATIONS,
) -> Column:
    """Map a tracker spelling to its canonical fleet name.

    The first matching rule wins:

    1. NULL stays NULL; blank gives ''.
    2. The text without white space equals an abbreviation exactly: prefix
       plus the hull name.
    3. `N` (any case), then dots, dashes or white space, then a rest:
       prefix plus the rest in title case.
    4. The prefix (any case), optional white space, then a rest: prefix plus
       the rest split at lower-to-upper steps, in title case.
    5. `Nd` (any case), optional white space, then a rest: as rule 3.
    6. Anything else: prefix plus the whole text in title case.
    """
    s = strip(_col(c))
    compact = F.regexp_replace(s, r"\s", "")
    head = F.lit(prefix + " ")

    abbreviated = None
    for short, hull in abbreviations.items():
        cond, val = compact == short, F.lit(f"{prefix} {hull}")
        abbreviated = F.when(cond, val) if abbreviated is None else abbreviated.when(cond, val)

    initial_re = r"(?i)^N[.\s\-]+(.+)$"
    prefix_re = rf"(?i)^{prefix}\s*(.+)$"
    short_re = r"(?i)^Nd\s*(.+)$"
    camel = F.regexp_replace(strip(F.regexp_extract(s, prefix_re, 1)), "([a-z])([A-Z])", "$1 $2")

    rule = (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s == "", F.lit(""))
        .when(abbreviated.isNotNull(), abbreviated)
        .when(s.rlike(initial_re), F.concat(head, title_words(F.regexp_extract(s, initial_re, 1))))
        .when(s.rlike(prefix_re), F.concat(head, title_words(camel)))
        .when(s.rlike(short_re), F.concat(head, title_words(F.regexp_extract(s, short_re, 1))))
        .otherwise(F.concat(head, title_words(s)))
    )
    return rule
