"""What cleaning leaves out, record by record, so that nothing vanishes unseen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyage_ledger import config
from voyage_ledger.functions.money import currency_code
from voyage_ledger.operators.cleaning import unknown_currency_lines
from voyage_ledger.operators.linkage import statements_without_amount
from voyage_ledger.sources.broker import quarantined_broker_lines
from voyage_ledger.sources.sheets import sheets_without_header

_SHEETS = (
    (config.OPEN_POSITIONS_SHEET, config.OPEN_POSITIONS_MARKERS),
    (config.CLAIMS_SHEET, config.CLAIMS_MARKERS),
    (config.BUDGET_SHEET, config.BUDGET_MARKERS),
)


def dropped_inputs(tracker_rows: DataFrame, broker_feed: DataFrame, staged_port_costs: DataFrame,
                   staged_laytime: DataFrame, claims: DataFrame) -> DataFrame:
    """(source, ref, reason, detail) of every tracker sheet without a header,
    broker line that is no message, port-cost line in a currency without a
    rate, and laytime statement without a usable amount.  detail is the
    currency of a port-cost line, else NULL; exact repeats are listed once."""
    def listed(df: DataFrame, source: str, ref, reason, detail=F.lit(None)) -> DataFrame:
        return df.select(F.lit(source).alias("source"), ref.alias("ref"), reason.alias("reason"),
                         detail.cast("string").alias("detail"))

    found = listed(
        quarantined_broker_lines(broker_feed), "broker_line",
        F.concat("feed_file", F.lit(":"), F.col("line_no").cast("string")),
        F.when(F.startswith("reason", F.lit("missing key")), "missing_key").otherwise("not_one_object"))
    for sheet, markers in _SHEETS:
        found = found.unionByName(listed(
            sheets_without_header(tracker_rows, sheet, markers), "tracker_sheet",
            F.concat("workbook", F.lit("/"), "sheet"), F.lit("no_header")))
    found = found.unionByName(listed(
        unknown_currency_lines(staged_port_costs), "port_cost_line", F.col("port_call_id"), F.lit("unknown_currency"),
        F.coalesce(currency_code("currency"), F.lit(""))).distinct())
    return found.unionByName(listed(
        statements_without_amount(staged_laytime, claims), "laytime_statement", F.col("laytime_id"),
        F.lit("no_usable_amount")))
