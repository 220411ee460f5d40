"""Secrets in texts, found over a trigram index, in DataFrame expressions only.

Each rule is a regular expression.  From its literal parts follows which
trigrams a matching text must hold (`regex_trigrams`); the index lists, for
each of those trigrams, the texts that hold it.  Intersecting the lists gives
the candidates of a rule, and only they are searched with its expression.
Rules without mandatory trigrams search every text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyage_ledger.llm.regex_trigrams import trigram_query
from voyage_ledger.llm.sized_join import small_or_shuffled
from voyage_ledger.session import ensure_checkpoint_dir


class Rule(NamedTuple):
    """Matches of `pattern` count if group `value` has `least` characters."""
    kind: str
    pattern: str
    value: int = 0
    least: int = 1


#: What stands between the parts of a key: spaces and line breaks, also escaped ones, and marks of quoted text.
_BETWEEN = r"""(?:[\s"',>#*|]|\\[rn])*+"""
#: A private key up to its END line. Without one: its header fields, the long
#: runs of base64 that follow, and one shorter run that has a line to itself.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:(?:(?!-----)[\s\S])*+-----END [A-Z ]{0,30}PRIVATE KEY-----|"
    rf"(?:{_BETWEEN}(?:Proc-Type|DEK-Info):[^\n\\]*+)*+(?:{_BETWEEN}[A-Za-z0-9+/=]{{16,}}+)*+"
    rf"""(?:(?=["',]*+\s*?(?:\n|\\[rn])){_BETWEEN}[A-Za-z0-9+/=]++(?=["',]*+[^\S\n]*+(?:\n|\\|\Z)))?+)""")

RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35,}"),
    Rule("signed", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
    Rule("private", PRIVATE_KEY),
)
SPAN = "array<struct<start:int,kind_no:int,stop:int,kind:string>>"


def trigram_postings(docs: DataFrame, text_col: str, trigrams: list[str]) -> DataFrame:
    """The index: (trigram, text_key) for each text that holds the trigram,
    in either case; text_key is a hash of the text."""
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda g: F.contains(F.col("_folded"), g))
    return (docs.select(F.xxhash64(text_col).alias("text_key"), F.lower(text_col).alias("_folded"))
            .select(F.explode(held).alias("trigram"), "text_key"))


def candidates(docs: DataFrame, text_col: str, rules: tuple[Rule, ...]) -> DataFrame:
    """(text_key, kinds): the texts whose trigrams satisfy the query of at
    least one rule, and the kinds of those rules."""
    rows = []
    needs = []
    for rule in rules:
        conditions = trigram_query(rule.pattern)
        if conditions:
            needs.append((rule.kind, len(conditions)))
        for c, ways in enumerate(conditions):
            rows += [(g, rule.kind, c, w, len(way)) for w, way in enumerate(ways) for g in sorted(way)]
    spark = docs.sparkSession
    terms = spark.createDataFrame(rows, "trigram string, kind string, condition int, way int, need int")
    asked = spark.createDataFrame(needs, "kind string, conditions int")
    lists = trigram_postings(docs, text_col, sorted({r[0] for r in rows}))
    met = (lists.join(F.broadcast(terms), "trigram").groupBy("text_key", "kind", "condition", "way", "need")
           .agg(F.count_distinct("trigram").alias("n")).filter("n = need"))
    return (met.groupBy("text_key", "kind").agg(F.count_distinct("condition").alias("n"))
            .join(F.broadcast(asked), "kind").filter("n = conditions")
            .groupBy("text_key").agg(F.collect_set("kind").alias("kinds")))


def _matches(text: Column, rule: Rule, number: int) -> Column:
    """Where the leftmost non-overlapping matches of a rule lie, in characters.

    Cutting the text at the matches gives what stands between them, so adding
    up the lengths of both gives the positions."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    steps = F.zip_with(F.split(text, rule.pattern, -1), found, lambda gap, hit: F.struct(
        F.length(gap).alias("gap"), hit.alias("hit")))
    value = lambda hit: F.regexp_extract(hit, rule.pattern, rule.value) if rule.value else hit
    none = F.array().cast(SPAN)

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        stop = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("kind_no"), stop.alias("stop"),
                        F.lit(rule.kind).alias("kind"))
        return F.struct(stop.alias("at"), F.when(
            F.length(value(x["hit"])) >= rule.least, F.concat(state["spans"], F.array(span).cast(SPAN))
        ).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(steps, start, step, lambda s: s["spans"])).otherwise(none)


def find_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds secrets: the matches of all rules in each text, as structs of
    start, kind_no, stop and kind, sorted by start and then in the order of
    `rules`; positions count characters, stop is exclusive.

    Matches of one rule never overlap, those of different rules may.  A NULL
    or empty text has none.  A column named secrets is replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    indexed = [r for r in rules if trigram_query(r.pattern)]
    docs = docs.select(*[c for c in docs.columns if c.lower() != "secrets"])
    columns = docs.columns
    kinds = F.array().cast("array<string>")
    if indexed:
        found = candidates(docs, text_col, tuple(indexed)).checkpoint(eager=True)
        named = found.select(F.col("text_key").alias("_key"), F.col("kinds").alias("_kinds"))
        docs = docs.join(small_or_shuffled(named), F.xxhash64(text_col) == F.col("_key"), "left")
        kinds = F.coalesce("_kinds", kinds)
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = [_matches(text, r, i) if r not in indexed else
             F.when(F.array_contains(kinds, r.kind), _matches(text, r, i)).otherwise(F.array().cast(SPAN))
             for i, r in enumerate(rules)]
    return docs.select(*columns, F.sort_array(F.concat(*parts)).alias("secrets"))


def mask_secrets(docs: DataFrame, text_col: str = "text", spans_col: str = "secrets", mask: str = "[secret]") -> DataFrame:
    """Puts `mask` in place of each secret; overlapping ones get a single mask."""
    text = F.col(text_col)

    def step(state: Column, x: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(x["start"] - state["at"], F.lit(0)))
        return F.when(x["stop"] <= state["at"], state).otherwise(F.struct(
            F.concat(state["done"], gap, F.when(x["start"] >= state["at"], F.lit(mask)).otherwise(F.lit(""))).alias("done"),
            x["stop"].alias("at")))

    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    masked = F.aggregate(spans_col, start, step, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    return docs.withColumn(text_col, F.when(F.size(spans_col) > 0, masked).otherwise(text))
