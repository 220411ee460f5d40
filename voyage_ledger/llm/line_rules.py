"""Line-first cleaning of texts, in DataFrame expressions only.

Every line of a text is judged on its own: a line that is mostly punctuation,
a row of menu entries or a boilerplate notice is taken out.  A text that
loses too much this way, or that is too short or repeats itself, is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
#: What stands between the entries of a menu.
SEPARATING = "|»›•"
#: A line fails with at least this many punctuation marks that are at least
#: this share of its characters other than spaces.
PUNCTUATION_MARKS, PUNCTUATION_SHARE = 8, 0.18
#: A line is navigation with at least this many separators between entries,
#: when there are at most this many words for each.
SEPARATORS, WORDS_PER_SEPARATOR = 4, 4
#: A text that keeps less than this share of its characters is rejected.
LEAST_KEPT = 0.7
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
#: A line with a boilerplate phrase fails if it has at most this many characters,
#: or if phrases make up this share of it; a long paragraph may mention one.
NOTICE_CHARS, PHRASE_SHARE = 200, 0.2
#: Phrases of licence notes, notices and page furniture, as found in lower case.
BOILERPLATE = (
    "licensed under the ", "all rights reserved", "general public license", "terms of use", "terms of service",
    "privacy policy", "this site uses cookies", "we use cookies", "enable javascript", "click here to",
    "subscribe to our newsletter", "lorem ipsum",
)


def _length_without(text: Column, parts: Iterable[str]) -> Column:
    for part in parts:
        text = F.replace(text, F.lit(part), F.lit(""))
    return F.length(text)


#: Low bits of a run's hash that give way to its position while sorting.
_PLACE_BITS = 24


def _runs(words: Column) -> Column:
    """A hash of each run of three words."""
    return F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                   1, F.greatest(F.size(words) - 2, F.lit(0)))


def _add_repeated_words(step: DataFrame) -> DataFrame:
    """Adds n_repeat_words: the words inside a run of `_runs` that occurs at
    least twice.

    Runs are sorted as plain numbers, the position in the low bits; neighbours
    that agree in the high bits are looked at again with their full hash.  Then
    each start of a repeated run covers three words, or as many as lie before
    the next such start."""
    place = (1 << _PLACE_BITS) - 1
    step = step.withColumn("_sorted", F.when(
        (F.size(F.array_distinct("_runs")) < F.size("_runs")) & (F.size("_runs") <= place),
        F.sort_array(F.transform("_runs", lambda run, i: run.bitwiseAND(F.lit(~place)).bitwiseOR(i.cast("long"))))))
    close = F.filter("_sorted", lambda x, k: (
        (x.bitwiseXOR(F.get("_sorted", k - 1)) <= place) & (x.bitwiseXOR(F.get("_sorted", k - 1)) >= 0))
        | ((x.bitwiseXOR(F.get("_sorted", k + 1)) <= place) & (x.bitwiseXOR(F.get("_sorted", k + 1)) >= 0)))
    places = F.transform(close, lambda x: x.bitwiseAND(F.lit(place)).cast("int"))
    every = F.when(F.size("_runs") > place, F.sequence(F.lit(0), F.size("_runs") - 1))
    step = step.withColumn("_places", F.coalesce(places, every))
    step = step.withColumn("_ordered", F.sort_array(F.transform(
        "_places", lambda at: F.struct(F.get("_runs", at).alias("run"), at.alias("at")))))
    beside = F.filter("_ordered", lambda x, k: F.coalesce(x["run"] == F.get("_ordered", k - 1)["run"], F.lit(False))
                      | F.coalesce(x["run"] == F.get("_ordered", k + 1)["run"], F.lit(False)))
    step = step.withColumn("_starts", F.sort_array(F.transform(beside, lambda x: x["at"])))
    covered = F.aggregate(
        F.transform("_starts", lambda at, k: F.least(F.lit(3), F.coalesce(F.get("_starts", k + 1) - at, F.lit(3)))),
        F.lit(0), lambda total, n: total + n)
    return step.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words stand between spaces and line breaks; word_chars counts their
    characters; n_dup_lines the lines with a word that equal an earlier line;
    n_repeat_words the words inside runs of three words that the text has at
    least twice (runs are compared by 64-bit hashes).  NULL counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kept = [F.col(c) for c in docs.columns if c.lower() not in names]
    step = docs.select(
        *kept,
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
            F.split(trimmed, r"[ \t\n\x0B\f\r]+")).alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("_lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
    step = step.select(
        "*", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _runs(F.col("_words")).alias("_runs"))
    return _add_repeated_words(step).select(*kept, *names)


def _any_phrase(folded: Column) -> Column:
    return reduce(or_, [F.contains(folded, F.lit(phrase)) for phrase in BOILERPLATE])


def _is_notice(folded: Column) -> Column:
    size = F.length(folded)
    return _any_phrase(folded) & (
        (size <= NOTICE_CHARS) | (size - _length_without(folded, BOILERPLATE) >= PHRASE_SHARE * size))


def _is_menu(line: Column) -> Column:
    bars = F.length(line) - _length_without(line, SEPARATING)
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    return (bars >= SEPARATORS) & (spaces + 1 <= (WORDS_PER_SEPARATOR + 1) * bars)


def _is_punctuation(line: Column) -> Column:
    marks = F.length(F.regexp_replace(line, r"\P{Punct}+", ""))
    full = F.length(F.replace(line, F.lit(" "), F.lit("")))
    return (marks >= PUNCTUATION_MARKS) & (marks >= PUNCTUATION_SHARE * full)


def passing_lines(text: Column, folded: Column) -> Column:
    """The lines of `text`, also given in lower case, that pass every rule. The rules for menus and for
    phrases are tried only on texts that hold a separator or a phrase."""
    lines = F.filter(F.split(text, "\n"), lambda line: ~_is_punctuation(line))
    has_bars = reduce(or_, [F.contains(text, F.lit(c)) for c in SEPARATING])
    lines = F.when(has_bars, F.filter(lines, lambda line: ~_is_menu(line))).otherwise(lines)
    return F.when(_any_phrase(folded), F.filter(lines, lambda line: ~_is_notice(F.lower(line)))).otherwise(lines)


def clean_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the `text_statistics`, clean_text (the text without its failed
    lines), base_failed and kept.

    base_failed marks fewer than MIN_WORDS words, or more than
    MAX_REPEATED_PERCENT of them in repeated runs.  kept is false for those and
    for texts that keep less than LEAST_KEPT of their characters.  A NULL text
    has an empty clean_text and is not kept.  Columns of `docs` with the name
    of an added one are replaced.
    """
    made = {"clean_text", "base_failed", "kept"}
    step = text_statistics(docs.select(*[c for c in docs.columns if c.lower() not in made]), text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    step = step.withColumn("_folded", F.lower(text))
    step = step.withColumn("clean_text", F.array_join(passing_lines(text, F.col("_folded")), "\n")).drop("_folded")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return step.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.length("clean_text") >= LEAST_KEPT * F.length(text)))


def passing_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows that `clean_lines` keeps, with its columns.

    The condition looks at the row's number, which is never negative: a filter
    on such a column stays above the computation, while the optimizer would
    copy a plain one into itself for every column that it builds on."""
    numbered = F.col("kept") & (F.monotonically_increasing_id() >= 0)
    return clean_lines(docs, text_col).withColumn("kept", numbered).filter("kept")
