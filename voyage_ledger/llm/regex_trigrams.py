"""Which trigrams must a text hold for a regular expression to match it?

The answer is a Boolean query: a list of conditions that must all hold, each a
list of alternatives, each a set of trigrams that must all occur.  It follows
from the literal parts of the expression (Cox, "Regular Expression Matching
with a Trigram Index", 2012).  An expression without a literal run of three
characters has no condition and needs a full scan.
"""

from __future__ import annotations

import re
from itertools import product

Alternatives = list[frozenset[str]]
#: More spellings than this of one literal part are not listed.
_MOST = 64


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def _spellings(op: object, value: object) -> set[str] | None:
    """All texts that this part of an expression can match, if they are few."""
    name = str(op)
    if name == "LITERAL":
        return {chr(value).lower()}
    if name == "IN":
        chars: set[str] = set()
        for kind, x in value:
            if str(kind) == "LITERAL":
                chars.add(chr(x).lower())
            elif str(kind) == "RANGE" and x[1] - x[0] < 8:
                chars |= {chr(c).lower() for c in range(x[0], x[1] + 1)}
            else:
                return None
        return chars if len(chars) <= 8 else None
    if name == "SUBPATTERN":
        return _sequence(value[-1])
    if name == "BRANCH":
        ways = [_sequence(way) for way in value[1]]
        return None if None in ways else set().union(*ways)
    if name == "MAX_REPEAT" and value[1] <= 5:
        part = _sequence(value[2])
        return None if part is None else {
            "".join(x) for n in range(value[0], value[1] + 1) for x in product(part, repeat=n)}
    return None


def _sequence(parts: object) -> set[str] | None:
    found = {""}
    for op, value in parts:
        more = _spellings(op, value)
        if more is None or len(found) * len(more) > _MOST:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[Alternatives]:
    """The query for `pattern`, over texts in lower case."""
    conditions: list[Alternatives] = []

    def close(literals: set[str]) -> None:
        sets = {_trigrams(x) for x in literals}
        if frozenset() not in sets:
            conditions.append(sorted((s for s in sets if not any(o < s for o in sets)), key=sorted))

    run = {""}
    for op, value in re._parser.parse(pattern):
        more = _spellings(op, value)
        if more is None:
            close(run)
            run = {""}
        elif len(run) * len(more) > _MOST:
            close(run)
            run = more
        else:
            run = {a + b for a in run for b in more}
    close(run)
    return conditions
