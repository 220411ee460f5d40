"""The broker e-mail feed: JSON lines to staged messages.

Each feed line is parsed where it lies, as a column expression; lines are
never gathered or re-ordered, so a feed of any size parses in parallel and
every message keeps its file and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyage_ledger.functions.text import strip

MESSAGE_KEYS = ("message_id", "received_at", "from", "subject", "body")


def _parsed(feed: DataFrame) -> DataFrame:
    line = F.col("line")
    # Inside a list the line must be exactly one object: a second one, or text
    # before or after it, makes another list, another key beside it, or none.
    listed = F.concat(F.lit('{"lines":['), line, F.lit('],"end":1}'))
    blank = strip(line) == ""
    read = F.struct(
        F.from_json(listed, "lines array<map<string,string>>, end int", {"allowSingleQuotes": "false"}).alias("json"),
        F.size(F.json_object_keys(listed)).alias("keys"))
    # As a generated row, so that filters use what is parsed and don't parse again.
    parsed = feed.select("feed_file", "line_no", line.isNull().alias("_null"), blank.alias("_blank"),
                         F.explode(F.array(read)).alias("_read"))
    one = (F.size("_read.json.lines") == 1) & (F.col("_read.json.end") == 1) & (F.col("_read.keys") == 2)
    parsed = parsed.withColumn("m", F.when(one, F.col("_read.json.lines")[0]))
    missing = F.filter(F.array(*[F.lit(k) for k in MESSAGE_KEYS]), lambda k: ~F.map_contains_key("m", k))
    reason: Column = (
        F.when(F.col("_null") | F.col("_blank"), F.lit(None))
        .when(F.col("m").isNull(), F.lit("not a JSON object"))
        .when(F.size(missing) > 0, F.concat(F.lit("missing key: "), F.array_join(missing, ", ")))
    )
    return parsed.withColumn("reason", reason)


def _value(key: str) -> Column:
    """The last value of a key, which counts if a line repeats it."""
    return F.element_at(F.filter(F.map_entries("m"), lambda e: e["key"] == key), -1)["value"]


def read_broker_messages(feed: DataFrame) -> DataFrame:
    """One staged message per well-formed feed line: the five values as
    decoded JSON text (a non-string value as its JSON text), `from` renamed
    to from_addr, and the source file and line number.  Blank lines and
    malformed lines give no row (see `quarantined_broker_lines`)."""
    ok = _parsed(feed).filter(~F.col("_null") & ~F.col("_blank") & F.col("reason").isNull())
    return ok.select("feed_file", "line_no", *[_value(k).alias("from_addr" if k == "from" else k) for k in MESSAGE_KEYS])


def quarantined_broker_lines(feed: DataFrame) -> DataFrame:
    """Non-blank feed lines that are not a JSON object holding every key,
    with file, line number and reason."""
    return _parsed(feed).filter(F.col("reason").isNotNull()).select("feed_file", "line_no", "reason")
