"""Queries against their DuckDB reference SQL over the same raw tables."""

import math
import os

import duckdb
import pytest

from voyage_ledger.operators import analytics, cleaning, quality, staging
from voyage_ledger.plans import catalog
from voyage_ledger.plans.reference_sql import QUERY_SQL
from voyage_ledger.sources.tables import RAW_TABLE_NAMES

# Jobs that write outputs or run streams are compared with their batch
# queries in test_jobs.
WRITING_JOBS = {"clean_all", "build_mart", "quality_gates", "voyage_reports", "broker_feed_stream",
                "port_costs_stream", "claims_stream_latest"}

CASES = {
    "stage_flat_rates": staging.STAGE_FLAT_RATES_SQL,
    "clean_ports": cleaning.CLEAN_PORTS_SQL,
    "check_one_per_voyage": quality.CHECK_ONE_PER_VOYAGE_SQL,
    "freight_arithmetic_check": analytics.FREIGHT_ARITHMETIC_CHECK_SQL,
    "top_ports_by_calls": analytics.TOP_PORTS_BY_CALLS_SQL,
    "laycan_compliance": analytics.LAYCAN_COMPLIANCE_SQL,
    "bunker_price_by_port_month": analytics.BUNKER_PRICE_BY_PORT_MONTH_SQL,
    **{n: q for n, q in QUERY_SQL.items() if hasattr(catalog, n) and n not in WRITING_JOBS},
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "item") and not isinstance(v, str):
        return _norm(v.item())
    return v


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    con = duckdb.connect()
    for t in RAW_TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cols = [d[0] for d in con.execute(CASES[name]).description]
    expected = sorted((tuple(_norm(v) for v in row) for row in con.execute(CASES[name]).fetchall()), key=repr)
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in getattr(catalog, name)(spark, folder).collect()), key=repr)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-6, abs=1e-3)
            else:
                assert a == b, (g, e)
