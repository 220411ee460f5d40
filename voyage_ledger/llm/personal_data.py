"""Personal data in texts by a semi-Markov conditional random field.

Fixed patterns find what is surely an e-mail address, an IP address, a payment
card or an international phone number.  Around every `@` and every run of
digits, the model then scores whole segments of up to MOST_TOKENS tokens by
features of the complete span, such as its digits, separators and checksum,
and dynamic programming picks the best division into entities and other text
(Sarawagi and Cohen, "Semi-Markov Conditional Random Fields", 2004).  It
learns from the spans of the fixed patterns with some of the formatting taken
away, so it also finds addresses and numbers that are written less strictly.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voyage_ledger.llm.words import with_columns, with_fields

KINDS = ("email", "ip", "card", "phone")
MOST_TOKENS = 11
#: Stretches of text to learn from, at most, and documents to draw them from.
SAMPLE_STRETCHES, SAMPLE_DOCS = 400, 2000

_AT_RUN = re.compile(r"[A-Za-z0-9._%+@-]*")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_EMAIL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-@")
#: Runs that can hold an entity: digits with at most two marks between them, or
#: what stands around an `@`.
_NUMBERS = re.compile(r"[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}")
_BEFORE_AT = re.compile(r"\s?[^\s@]{1,64}")
_AFTER_AT = re.compile(r"\s?[^\s@]{1,255}")
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\s+|.", re.DOTALL)
Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _octets(parts: list[str]) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def sure_spans(text: str) -> list[Span]:
    """(start, stop, kind) of what the fixed patterns find, by kind and start.
    Matches of a pattern do not overlap; those that fail its test are dropped."""
    found: list[Span] = []
    at = text.find("@")
    while at >= 0:
        start = at
        while start and text[start - 1] in _EMAIL_CHARS:
            start -= 1
        stop = _AT_RUN.match(text, at).end()
        found += [(m.start(), m.end(), "email") for m in _EMAIL.finditer(text, start, stop)]
        at = text.find("@", stop)
    found += [(m.start(), m.end(), "ip") for m in _IP.finditer(text) if _octets(m[0].split("."))]
    found += [(m.start(), m.end(), "card") for m in _CARD.finditer(text)
              if 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    return found + [(m.start(), m.end(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


def stretches(text: str) -> list[tuple[int, int]]:
    """Where an entity could stand."""
    found = [m.span() for m in _NUMBERS.finditer(text)]
    at = text.find("@")
    while at >= 0:
        before = _BEFORE_AT.match(text[max(0, at - 65) : at][::-1])
        after = _AFTER_AT.match(text, at + 1)
        if before and after:
            found.append((at - before.end(), after.end()))
        at = text.find("@", at + 1)
    return found


FEATURES = 24


def span_features(span: str, before: str, after: str) -> list[float]:
    """What a whole candidate span looks like, and what stands beside it."""
    digits = _digits(span)
    n, groups = len(digits), re.findall(r"[0-9]+", span)
    marks = {c for c in span if not c.isalnum()}
    letters = any(c.isalpha() for c in span)
    name, _, domain = span.partition("@")
    return [float(x) for x in (
        1, letters, "@" in span, bool(name.strip()) and "." in domain.strip(" .") and span.count("@") == 1,
        not marks - set("@._%+-"), n == 0, 1 <= n <= 6, 7 <= n <= 12, 13 <= n <= 19, n > 19,
        len(groups) == 4 and marks == {"."}, len(groups) == 4 and _octets(groups), 13 <= n <= 19 and passes_luhn(digits),
        span[0] == "+", span[0] == "(" and ")" in span, bool(marks & set("()")), marks <= set(" -") and not letters,
        marks <= set(" -().+") and len(groups) >= 3, span[0].isspace() or span[-1].isspace(),
        span[-1] in ".,;:-(" or span[0] in ".,;:-)", before.isalnum() or before == "+", after.isalnum(),
        len(set(map(len, groups))) == 1 and len(groups) > 1, not digits and "@" not in span)]


class Model(NamedTuple):
    """Weights of span features by kind; the last row is for other text."""
    weights: np.ndarray


def candidates(text: str, start: int, stop: int) -> tuple[list[int], np.ndarray]:
    """Where the tokens of a stretch begin (with its end), and the features of
    the segments of each length from each token on."""
    edges = [m.start() for m in _TOKEN.finditer(text, start, stop)] + [stop]
    table = np.zeros((len(edges) - 1, MOST_TOKENS, FEATURES))
    for i in range(len(edges) - 1):
        for n in range(min(MOST_TOKENS, len(edges) - 1 - i)):
            a, b = edges[i], edges[i + n + 1]
            table[i, n] = span_features(text[a:b], text[a - 1 : a], text[b : b + 1])
    return edges, table


def _scores(table: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores by token, length and kind; other text is one token long, and
    segments that would pass the end are impossible."""
    scores = table @ weights.T
    scores[:, 1:, -1] = -np.inf
    scores[table[:, :, 0] == 0] = -np.inf
    return scores


def decode(edges: list[int], table: np.ndarray, model: Model) -> list[Span]:
    """The entities of the best division of a stretch into segments."""
    scores, n = _scores(table, model.weights), len(table)
    best, choice = np.full(n + 1, -np.inf), [(0, 0)] * (n + 1)
    best[0] = 0
    for i in range(n):
        for size in range(min(MOST_TOKENS, n - i)):
            kind = int(scores[i, size].argmax())
            if best[i] + scores[i, size, kind] > best[i + size + 1]:
                best[i + size + 1], choice[i + size + 1] = best[i] + scores[i, size, kind], (size + 1, kind)
    found, at = [], n
    while at:
        size, kind = choice[at]
        if kind < len(KINDS):
            found.append((edges[at - size], edges[at], KINDS[kind]))
        at -= size
    return found[::-1]


def _gradient(table: np.ndarray, truth: list[tuple[int, int, int]], weights: np.ndarray) -> np.ndarray:
    """Features of the true segments less those expected by the model."""
    scores, n = _scores(table, weights), len(table)
    whole = np.logaddexp.reduce(scores, axis=2)
    ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = behind[n] = 0
    for i in range(n):
        reach = min(MOST_TOKENS, n - i)
        ahead[i + 1 : i + 1 + reach] = np.logaddexp(ahead[i + 1 : i + 1 + reach], ahead[i] + whole[i, :reach])
    for i in range(n - 1, -1, -1):
        reach = min(MOST_TOKENS, n - i)
        behind[i] = np.logaddexp.reduce(whole[i, :reach] + behind[i + 1 : i + 1 + reach])
    after = np.full((n, MOST_TOKENS), -np.inf)
    for size in range(min(MOST_TOKENS, n)):
        after[: n - size, size] = behind[size + 1 :]
    chance = np.exp(ahead[:n, None, None] + scores + after[:, :, None] - ahead[n])
    out = -np.einsum("ijk,ijf->kf", chance, table)
    for i, size, kind in truth:
        out[kind] += table[i, size - 1]
    return out


def _loosen(span: str, kind: str, pick: random.Random) -> str:
    """The same entity with less strict formatting."""
    if kind == "email":
        return pick.choice([span, span.replace("@", " @ "), span.replace("@", "@ ")])
    if kind == "phone":
        return pick.choice([span, re.sub(r"^\+[0-9]{1,2}[\x20-]?(?=[(0-9])", "", span) or span])
    return span


def learn(texts: list[str], epochs: int = 12, rate: float = 0.5) -> Model:
    """A model from texts, labelled by the fixed patterns."""
    pick, examples = random.Random(23), []
    for text in texts:
        for start, stop, kind in sure_spans(text):
            lead, tail = text[max(0, start - 12) : start], text[stop : stop + 12]
            if stretches(lead) or stretches(tail) or len(examples) >= SAMPLE_STRETCHES:
                continue
            span = _loosen(text[start:stop], kind, pick)
            examples.append((lead + span + tail, len(lead), len(lead) + len(span), KINDS.index(kind)))
        for a, b in stretches(text):
            if len(examples) < SAMPLE_STRETCHES and not sure_spans(text[max(0, a - 30) : b + 30]):
                examples.append((text[a:b], 0, 0, -1))
    weights, ready = np.zeros((len(KINDS) + 1, FEATURES)), []
    for text, start, stop, kind in examples:
        edges, table = candidates(text, 0, len(text))
        if kind >= 0 and not (start in edges and stop in edges and edges.index(stop) - edges.index(start) <= MOST_TOKENS):
            continue
        outside = [(i, 1, len(KINDS)) for i, a in enumerate(edges[:-1]) if not start <= a < stop]
        own = [(edges.index(start), edges.index(stop) - edges.index(start), kind)] if kind >= 0 else []
        ready.append((table, outside + own))
    for epoch in range(epochs):
        pick.shuffle(ready)
        for table, truth in ready:
            weights += rate / (1 + epoch) * (np.clip(_gradient(table, truth, weights), -5, 5) / 5 - 1e-4 * weights)
    return Model(weights)


def find_spans(text: str, model: Model) -> tuple[list[Span], list[Span]]:
    """The sure spans, and what the model adds beside them."""
    sure = sure_spans(text)
    more: list[Span] = []
    taken = sorted((a, b) for a, b, _ in sure)
    starts = np.array([a for a, _ in taken])
    reach = np.maximum.accumulate([b for _, b in taken]) if taken else starts

    def free(a: int, b: int) -> bool:
        last = int(np.searchsorted(starts, b)) - 1
        return last < 0 or reach[last] <= a

    last = 0
    for a, b in sorted(stretches(text)):
        a = max(a, last)
        if a < b and free(a, b) and model.weights.any():
            for piece in range(a, b, 400):
                more += decode(*candidates(text, piece, min(piece + 400, b)), model)
            last = b
    return sure, more


_SPAN = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType()),
                                  T.StructField("kind", T.StringType())]))


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds sure_spans and more_spans to every row of `docs`: arrays of start,
    stop (exclusive, both in characters) and kind, sorted by kind as in KINDS and
    then by start.

    sure_spans are those of the fixed patterns and may overlap between kinds;
    more_spans are what the model finds elsewhere.  It learns from a bounded
    sample of the same texts; if they hold no personal data it adds nothing.
    NULL and empty texts have no spans.  Columns of these names are replaced.
    """
    given = docs.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
    likely = given.filter(F.col("_text").rlike(r"@|[0-9]{2}")).select("_text", F.xxhash64("_text").alias("draw"))
    drawn = likely.orderBy("draw").limit(SAMPLE_DOCS)
    around = drawn.select("draw", F.explode(F.regexp_extract_all(
        "_text", F.lit(r"(?s).{0,30}(?:@|[0-9][0-9 ().-]{5,})[^\n]{0,60}"), F.lit(0))).alias("part"))
    parts = [r.part for r in around.orderBy("draw", "part").limit(4 * SAMPLE_STRETCHES).collect()]
    model = docs.sparkSession.sparkContext.broadcast(learn(parts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = {kind: i for i, kind in enumerate(KINDS)}
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            sure, more = [], []
            for text in batch["_text"]:
                for out, spans in zip((sure, more), find_spans(text.as_py(), model.value)):
                    out.append([{"start": a, "stop": b, "kind": k}
                                for a, b, k in sorted(spans, key=lambda s: (order[s[2]], s[0]))])
            yield with_columns(batch, {"sure_spans": pa.array(sure, kind), "more_spans": pa.array(more, kind)})

    return given.mapInArrow(run, with_fields(given.schema, sure_spans=_SPAN, more_spans=_SPAN)).drop("_text")
