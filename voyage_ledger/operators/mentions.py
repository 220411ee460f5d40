"""Which voyages and vessels the broker e-mails are about, and the file of
everything that happened on a voyage.

Voyage ids grow with the business, so they are not searched for one by one.
Every id and name is filed under one of the words in it, the one that fewest
others have; messages look up the words they contain, and only what that finds
is checked against the full text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voyage_ledger.functions.text import strip
from voyage_ledger.operators.analytics import received_day
from voyage_ledger.operators.dimensions import ballast_start
from voyage_ledger.operators.joins import broadcast_if_small

#: Letters and digits of any script.
_WORD = r"[\p{L}\p{Nd}]"


def _words(text: str | Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{_WORD}+"), F.lit(0))


def _stands_in(text: Column, value: Column) -> Column:
    """Whether `text` has `value` with no letter or digit next to it."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.coalesce(F.regexp_like(text, F.concat(F.lit(f"(?<!{_WORD})"), quoted, F.lit(f"(?!{_WORD})"))), F.lit(False))


def things_to_find(staged_voyages: DataFrame, staged_vessels: DataFrame) -> DataFrame:
    """(word, kind, value): every voyage id and vessel name under its rarest
    word; a value without letters and digits under the empty one."""
    values = staged_voyages.select(F.lit("voyage").alias("kind"), F.col("voyage_id").alias("value")).unionByName(
        staged_vessels.select(F.lit("vessel").alias("kind"), F.col("vessel_name").alias("value")))
    values = values.filter(strip("value") != "").distinct()
    words = values.select("kind", "value", F.explode(F.when(F.size(_words("value")) > 0, F.array_distinct(_words("value")))
                                                     .otherwise(F.array(F.lit("")))).alias("word"))
    uses = words.groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    return words.join(uses, "word").groupBy("kind", "value").agg(F.min(F.struct("uses", "word"))["word"].alias("word"))


def broker_mentions(messages: DataFrame, staged_voyages: DataFrame, staged_vessels: DataFrame) -> DataFrame:
    """(message_id, kind, value, in_subject, in_body) for every voyage id and
    vessel name that a message has word for word in its subject or body.

    A name inside a longer one counts too.  Messages with the same id count as
    one that says what any of them says."""
    things = broadcast_if_small(things_to_find(staged_voyages, staged_vessels).checkpoint(eager=True))
    line = ["feed_file", "line_no"]
    words = F.array_distinct(F.concat(F.array(F.lit("")), *[F.coalesce(_words(c), F.array().cast("array<string>"))
                                                            for c in ("subject", "body")]))
    likely = messages.select(*line, F.explode(words).alias("word")).join(things, "word").groupBy(*line).agg(
        F.collect_set(F.struct("kind", "value")).alias("things"))
    found = messages.dropDuplicates(line).join(likely, line).select(
        "message_id", "subject", "body", F.explode("things").alias("thing")).select(
        "message_id", "thing.*", _stands_in(F.col("subject"), F.col("thing.value")).alias("in_subject"),
        _stands_in(F.col("body"), F.col("thing.value")).alias("in_body"))
    return found.filter("in_subject or in_body").groupBy("message_id", "kind", "value").agg(
        F.max("in_subject").alias("in_subject"), F.max("in_body").alias("in_body"))


#: The dates of a voyage's records that belong in its file, by table.
_FILED = {
    "voyages": ("voyage_id", ("cp_date", "laycan_start", "laycan_end", "actual_load_date", "actual_discharge_date")),
    "invoices": ("invoice_id", ("invoice_date", "payment_date")),
    "laytime": ("laytime_id", ("nor_tendered", "commencement")),
    "stems": ("stem_id", ("stem_date",)),
    "port_costs": ("port_call_id", ("call_date",)),
}


def voyage_file(records: dict[str, DataFrame], messages: DataFrame, found: DataFrame) -> DataFrame:
    """(voyage_id, event, ref, event_date, event_no): every dated event of each
    voyage and every e-mail that mentions it, in order of time.

    `records` has the staged tables by their names in this module's list, `found`
    the `broker_mentions` of `messages`.  Repeated records count once; those of
    unknown voyages and events without a date are left out."""
    tables = dict(records)
    parts = []
    for name, (ref, dates) in _FILED.items():
        events = [F.struct(F.lit(d).alias("event"), F.to_date(d).alias("event_date")) for d in dates]
        if name == "voyages":
            events.append(F.struct(F.lit("ballast_start").alias("event"), ballast_start().alias("event_date")))
        parts.append(tables[name].select("voyage_id", F.col(ref).alias("ref"), F.explode(F.array(*events)).alias("e")).select(
            "voyage_id", "e.event", "ref", "e.event_date"))
    days = messages.groupBy("message_id").agg(F.min(received_day()).alias("event_date"))
    parts.append(found.filter("kind = 'voyage'").join(days, "message_id").select(
        F.col("value").alias("voyage_id"), F.lit("message").alias("event"), F.col("message_id").alias("ref"), "event_date"))
    rows = reduce(DataFrame.unionByName, parts).filter(F.col("event_date").isNotNull()).distinct()
    known = rows.join(tables["voyages"].select("voyage_id").distinct(), "voyage_id", "left_semi")
    order = Window.partitionBy("voyage_id").orderBy("event_date", "event", "ref")
    return known.withColumn("event_no", F.row_number().over(order))
