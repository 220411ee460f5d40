"""Distributed ordering helpers against their single-window equivalents."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from voyage_ledger.operators.analytics import rolling_tce_vessel
from voyage_ledger.operators.graph import connected_components
from voyage_ledger.operators.sequence import dense_number, previous_in_sequence


def test_dense_number(spark):
    rnd = random.Random(3)
    keys = rnd.sample(range(1, 100000), 500)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.n for r in dense_number(df, "k", "n", ranges=7).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_previous_in_sequence_with_a_hot_group(spark):
    rnd = random.Random(5)
    rows = [("hot" if rnd.random() < 0.4 else f"g{rnd.randint(0, 20)}", rnd.randint(0, 50), i) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, d int, id int")
    got = {r.id: r.prev_id for r in previous_in_sequence(df, ["g"], ["d", "id"], ["id"]).collect()}
    w = Window.partitionBy("g").orderBy("d", "id")
    want = {r.id: r.p for r in df.select("id", F.lag("id").over(w).alias("p")).collect()}
    assert got == want


def test_rolling_window(spark):
    import datetime as dt

    rnd = random.Random(9)
    base = dt.date(2022, 1, 1)
    rows = [(f"V{i}", f"S{rnd.randint(0, 2)}", base + dt.timedelta(days=rnd.randint(0, 400)),
             None if rnd.random() < 0.1 else float(rnd.randint(-50, 50))) for i in range(300)]
    df = spark.createDataFrame(rows, "voyage_id string, imo_number string, cp_date date, tce_usd double")
    got = {r.voyage_id: (r.rolling_tce, r.window_voyages) for r in rolling_tce_vessel(df).collect()}
    for vid, imo, d, _ in rows:
        window = [t for _, i2, d2, t in rows if i2 == imo and 0 <= (d - d2).days <= 89]
        vals = [t for t in window if t is not None]
        mean = sum(vals) / len(vals) if vals else None
        g = got[vid]
        assert g[1] == len(window)
        assert (g[0] is None and mean is None) or abs(g[0] - mean) < 1e-9


def test_connected_components(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (5, 4), (7, 7), (9, 8), (8, 6)], "src int, dst int")
    got = {r.node: (r.component, r.component_size) for r in connected_components(edges).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2), 7: (7, 1), 6: (6, 3), 8: (6, 3), 9: (6, 3)}
