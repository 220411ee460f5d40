"""Data-quality checks.

Each check returns rows instead of raising: either a verdict per check
(check, observed, expected, passed) or the offending keys.  Counts are taken
with scalar subqueries, so a check is one distributed plan with a one-row
result and nothing is collected to decide it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voyage_ledger import config
from voyage_ledger.functions import is_missing


def _count(df: DataFrame, cond: Column | None = None) -> Column:
    counted = F.count(F.lit(1)) if cond is None else F.count_if(cond)
    return F.coalesce(df.select(counted).scalar(), F.lit(0)).cast("long")


def _verdict_rows(spark: SparkSession, rows: list[tuple[str, Column, Column, Column]]) -> DataFrame:
    """One row per (check, observed, expected, passed) given as columns."""
    structs = [
        F.struct(F.lit(name).alias("check"), obs.cast("long").alias("observed"),
                 exp.cast("long").alias("expected"), ok.alias("passed"))
        for name, obs, exp, ok in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def check_not_blank(cleaned_voyages: DataFrame, cleaned_ports: DataFrame, staged_laytime: DataFrame,
                    imputed_laytime: DataFrame) -> DataFrame:
    """Blank discharge fields and port-call ports left after cleaning, and
    statements still without an amount."""
    spark = cleaned_voyages.sparkSession
    lay_missing = staged_laytime.join(imputed_laytime.select("laytime_id"), "laytime_id", "left_anti")
    obs = {
        "voyage_discharge_port": _count(cleaned_voyages, is_missing("discharge_port")),
        "voyage_discharge_country": _count(cleaned_voyages, is_missing("discharge_country")),
        "voyage_discharge_region": _count(cleaned_voyages, is_missing("discharge_region")),
        "port_call_port": _count(cleaned_ports, is_missing("port")),
        "laytime_amount": _count(lay_missing),
    }
    return _verdict_rows(spark, [(k, v, F.lit(0), v <= 0) for k, v in obs.items()])


def check_missing_budget(positions: DataFrame, max_missing: int = config.MAX_UNLINKED_POSITIONS) -> DataFrame:
    """At most `max_missing` open positions stay without a voyage reference."""
    obs = _count(positions, F.col("voy_ref").isNull())
    return _verdict_rows(positions.sparkSession,
                         [("positions_without_voyage", obs, F.lit(max_missing), obs <= max_missing)])


def check_row_counts(tables: Mapping[str, DataFrame], expected: Mapping[str, int] | None = None) -> DataFrame:
    """Row count of each named table against an exact expected count, or
    against being non-empty when none is given."""
    expected = dict(expected or {})
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        obs = _count(df)
        if name in expected:
            exp = F.lit(int(expected[name]))
            rows.append((name, obs, exp, obs == exp))
        else:
            rows.append((name, obs, F.lit(None), obs > 0))
    return _verdict_rows(spark, rows)


def check_one_per_voyage(staged_invoices: DataFrame, staged_laytime: DataFrame) -> DataFrame:
    """Voyages with more than one invoice or laytime statement."""
    def dup(df: DataFrame, source: str) -> DataFrame:
        return (
            df.groupBy("voyage_id").agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1)
            .select(F.lit(source).alias("source"), "voyage_id", "rows")
        )

    return dup(staged_invoices, "freight_invoices").unionByName(dup(staged_laytime, "laytime_statements"))


def check_leg_shape(legs: DataFrame, enriched: DataFrame) -> DataFrame:
    """Two legs per sound voyage, and every leg id ending in -L or -B."""
    n_legs = _count(legs)
    expected = _count(enriched) * 2
    bad = _count(legs, ~F.coalesce(F.col("voyage_id").rlike("-(L|B)$"), F.lit(False)))
    return _verdict_rows(legs.sparkSession, [
        ("leg_count", n_legs, expected, n_legs == expected),
        ("leg_suffix", bad, F.lit(0), bad == 0),
    ])


def base_voyage_id(leg_voyage_id: str = "voyage_id") -> Column:
    """A leg's voyage id without its -L or -B suffix."""
    return F.regexp_replace(F.col(leg_voyage_id), "-(L|B)$", "")


def reconcile_freight(legs: DataFrame, staged_invoices: DataFrame,
                      tolerance: float = config.RECONCILE_TOLERANCE_USD) -> DataFrame:
    """Voyages whose allocated leg freight misses the invoice by more than
    the tolerance."""
    l = legs.groupBy(base_voyage_id().alias("voyage_id")).agg(F.sum("allocated_freight_usd").alias("legs_usd"))
    single = staged_invoices.groupBy("voyage_id").agg(
        F.count(F.lit(1)).alias("_n"), F.first("gross_freight_usd").alias("source_usd")
    ).filter(F.col("_n") == 1)
    return (
        l.join(single, "voyage_id")
        .select("voyage_id", "legs_usd", "source_usd", (F.col("legs_usd") - F.col("source_usd")).alias("gap"))
        .filter(F.abs("gap") > tolerance)
    )


def reconcile_bunker(legs: DataFrame, staged_stems: DataFrame,
                     tolerance: float = config.RECONCILE_TOLERANCE_USD) -> DataFrame:
    """Voyages whose leg bunker cost misses their stems by more than the
    tolerance."""
    l = legs.groupBy(base_voyage_id().alias("voyage_id")).agg(F.sum("bunker_cost_usd").alias("legs_usd"))
    s = staged_stems.groupBy("voyage_id").agg(
        F.sum(F.coalesce(F.col("total_cost_usd"), F.lit(0.0))).alias("source_usd"))
    return (
        l.join(s, "voyage_id")
        .select("voyage_id", "legs_usd", "source_usd", (F.col("legs_usd") - F.col("source_usd")).alias("gap"))
        .filter(F.abs("gap") > tolerance)
    )


def reconcile_port_canal(legs: DataFrame, usd_lines: DataFrame, enriched: DataFrame,
                         tolerance: float = config.RECONCILE_TOLERANCE_USD) -> DataFrame:
    """Total port fees and canal cost of the leg fact against the USD
    port-cost lines of load and discharge calls of sound voyages."""
    spark = legs.sparkSession
    lines = (
        usd_lines.filter(F.col("port_type").isin("load", "discharge"))
        .join(enriched.select("voyage_id"), "voyage_id", "left_semi")
    )
    mart = legs.agg(F.sum("port_cost_usd").alias("f"), F.sum("canal_transit_usd").alias("c"))
    stage = lines.agg(F.sum("fees_usd").alias("f"), F.sum("canal_usd").alias("c"))
    rows = []
    for measure, col in (("port_fees", "f"), ("canal", "c")):
        m = F.coalesce(mart.select(col).scalar(), F.lit(0.0))
        s = F.coalesce(stage.select(col).scalar(), F.lit(0.0))
        rows.append(F.struct(F.lit(measure).alias("measure"), m.alias("mart_usd"), s.alias("staging_usd"),
                             (m - s).alias("gap"), (F.abs(m - s) <= tolerance).alias("passed")))
    return spark.range(1).select(F.inline(F.array(*rows)))


def check_constraints(tables: Mapping[str, DataFrame],
                      rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Primary-key, unique and not-null violations.  `rules` lists
    (table, rule, column); by default the mart's own rules.  Every row whose
    key occurs more than once counts, as does every NULL key.

    Each (table, column) is counted once per key value and both rules are rows
    of that count; the per-column results are unioned, so the whole check is
    one job that plans and reads no column twice."""
    rules = rules or MART_RULES
    columns: dict[tuple[str, str], list[str]] = {}
    for table, rule, column in rules:
        columns.setdefault((table, column), []).append(rule)
    parts = []
    for (table, column), kinds in columns.items():
        counts = tables[table].groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        stats = counts.agg(
            F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
            F.coalesce(F.sum(F.when(F.col(column).isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0))
            .cast("long").alias("dups"),
        )
        rows = []
        for rule in kinds:
            v = F.col("nulls") if rule == "not_null" else F.col("dups")
            rows.append(F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                 F.lit(column).alias("column_name"), v.alias("violations"),
                                 (v == 0).alias("passed")))
        parts.append(stats.select(F.inline(F.array(*rows))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


MART_RULES = [
    ("dim_vessel", "primary_key", "imo_number"),
    ("dim_port", "primary_key", "port_id"),
    ("dim_charterer", "primary_key", "charterer_id"),
    ("dim_cargo", "primary_key", "cargo_id"),
    ("dim_date", "primary_key", "date_key"),
    ("voyage_legs", "primary_key", "leg_id"),
    ("dim_charterer", "unique", "charterer_name"),
    ("dim_cargo", "unique", "cargo_grade"),
    ("voyage_legs", "unique", "voyage_id"),
    ("dim_vessel", "not_null", "imo_number"),
    ("dim_port", "not_null", "port_id"),
    ("dim_charterer", "not_null", "charterer_id"),
    ("dim_cargo", "not_null", "cargo_id"),
    ("dim_date", "not_null", "date_key"),
    ("voyage_legs", "not_null", "leg_id"),
]


def check_references(staged_voyages: DataFrame, staged_invoices: DataFrame, staged_laytime: DataFrame,
                     statements_without_amount: DataFrame, unknown_currency: DataFrame,
                     staged_stems: DataFrame, staged_port_costs: DataFrame) -> DataFrame:
    """Missing partners: voyages without invoice or statement, statements
    without usable amount, lines in an unknown currency, and invoices, stems,
    port-cost lines and statements of no known voyage."""
    vid = staged_voyages.select("voyage_id")

    def rows(df: DataFrame, check: str, ref: str) -> DataFrame:
        return df.select(F.lit(check).alias("check"), F.col(ref).alias("ref"))

    orphans = [
        rows(staged_invoices.join(vid, "voyage_id", "left_anti"), "orphan_cost", "invoice_id"),
        rows(staged_stems.join(vid, "voyage_id", "left_anti"), "orphan_cost", "stem_id"),
        rows(staged_port_costs.join(vid, "voyage_id", "left_anti"), "orphan_cost", "port_call_id"),
        rows(staged_laytime.join(vid, "voyage_id", "left_anti"), "orphan_cost", "laytime_id"),
    ]
    parts = [
        rows(vid.join(staged_invoices.select("voyage_id"), "voyage_id", "left_anti"), "no_invoice", "voyage_id"),
        rows(vid.join(staged_laytime.select("voyage_id"), "voyage_id", "left_anti"), "no_laytime", "voyage_id"),
        rows(statements_without_amount, "no_usable_amount", "laytime_id"),
        rows(unknown_currency, "unknown_currency", "port_call_id"),
        *orphans,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def fact_warnings(legs: DataFrame, enriched: DataFrame, staged_voyages: DataFrame,
                  vessels: DataFrame) -> DataFrame:
    """Warnings about the fact that do not stop a build: legs of zero days,
    whose TCE is NULL ('zero_day_leg', ref = leg voyage id), and sound
    voyages whose IMO is not in the fleet list, which the report base drops
    ('unknown_vessel', ref = voyage id)."""
    zero = legs.filter(F.col("leg_days") == 0).select(F.lit("zero_day_leg").alias("check"), F.col("voyage_id").alias("ref"))
    unknown = (
        staged_voyages.join(enriched.select("voyage_id"), "voyage_id", "left_semi")
        .join(vessels.select("imo_number"), "imo_number", "left_anti")
        .select(F.lit("unknown_vessel").alias("check"), F.col("voyage_id").alias("ref"))
    )
    return zero.unionByName(unknown)


def check_metric(spark: SparkSession, name: str, value: Column | DataFrame, expected=None,
                 tolerance: float = 0.0001) -> DataFrame:
    """A named scalar against an expected value (within `tolerance` for
    numbers) or, with no expected value, against being true.  `value` is a
    one-column aggregate DataFrame or a scalar-subquery column; no row is a
    failure."""
    v = value.scalar() if isinstance(value, DataFrame) else value
    if expected is None:
        passed = F.coalesce(v.cast("boolean"), F.lit(False))
        exp = F.lit(None).cast("string")
    elif isinstance(expected, (int, float)) and not isinstance(expected, bool):
        passed = F.coalesce(F.abs(v.cast("double") - F.lit(float(expected))) <= tolerance, F.lit(False))
        exp = F.lit(str(expected))
    else:
        passed = F.coalesce(v.cast("string") == F.lit(str(expected)), F.lit(False))
        exp = F.lit(str(expected))
    return spark.range(1).select(
        F.lit(name).alias("check"), v.cast("string").alias("observed"), exp.alias("expected"),
        passed.alias("passed"),
    )


# Reference SQL (DuckDB, raw tables as views) for voyages with several invoices or statements.
CHECK_ONE_PER_VOYAGE_SQL = r"""
SELECT 'freight_invoices' AS source, trim(voyage_id, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS voyage_id, CAST(count(*) AS BIGINT) AS rows
FROM freight_invoices GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'laytime_statements' AS source, trim(voyage_id, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS voyage_id, CAST(count(*) AS BIGINT) AS rows
FROM laytime_statements GROUP BY 2 HAVING count(*) > 1
"""
