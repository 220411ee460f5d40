"""The auction against trying out every choice, on small invented cases."""

import random
from functools import lru_cache

from pyspark.sql import functions as F

from voyage_ledger.operators import assignment
from voyage_ledger.operators.assignment import assign_positions, best_assignment
from voyage_ledger.session import ensure_checkpoint_dir

SCHEMA = "workbook string, row_no long, voyage_id string, score int"


def greatest_sum(pairs):
    positions = sorted({p[:2] for p in pairs})

    @lru_cache(None)
    def best(i, taken):
        if i == len(positions):
            return 0
        return max([best(i + 1, taken)] + [
            s + best(i + 1, taken | {v}) for w, r, v, s in pairs if (w, r) == positions[i] and v not in taken])

    return best(0, frozenset())


def chosen(spark, pairs, **options):
    rows = spark.createDataFrame(pairs, SCHEMA)
    got = [tuple(r) for r in best_assignment(rows, ["workbook", "row_no"], ["voyage_id"], **options).collect()]
    assert set(got) <= set(pairs)
    assert len({g[:2] for g in got}) == len({g[2] for g in got}) == len(got)
    return got


def drawn(seed, workbook, positions=8, voyages=7):
    draw = random.Random(seed)
    return [(workbook, p, f"{workbook}{v}", draw.choice([1, 85, 90, 100]))
            for p in range(positions) for v in range(voyages) if draw.random() < 0.4]


def test_sum_is_the_greatest_possible(spark):
    """Many groups at once, and more positions than equal voyages."""
    cases = [drawn(seed, f"w{seed}-") for seed in range(30)]
    cases.append([("equal", p, v, 100) for p in range(9) for v in ("A", "B", "C")])
    got = chosen(spark, [pair for case in cases for pair in case])
    for case in cases:
        assert sum(g[3] for g in got if g[0] == case[0][0]) == greatest_sum(case)


def test_auction_of_large_groups_reaches_the_same_sum(spark):
    """Two good voyages beat one perfect one."""
    pairs = [("w", 1, "A", 100), ("w", 1, "B", 85), ("w", 2, "A", 85), ("x", 1, "C", 90)]
    assert sorted(chosen(spark, pairs, group_pairs=1)) == pairs[1:]
    other = drawn(5, "y", 4, 3)
    assert sum(g[3] for g in chosen(spark, other, group_pairs=0)) == greatest_sum(other)


def test_named_voyages_are_taken(spark):
    pairs = spark.createDataFrame([("w", 1, "A", 100), ("w", 1, "B", 90), ("w", 2, "A", 90)], SCHEMA)
    named = spark.createDataFrame([("A",), (None,)], "voy_ref string")
    assert [tuple(r) for r in assign_positions(pairs, named).collect()] == [("w", 1, "B", 90)]
    assert assign_positions(pairs.limit(0), named).count() == 0


def test_numbered_keys_are_not_sent_whole_to_every_task(spark):
    """There may be as many keys as pairs, so a join shuffles them."""
    ensure_checkpoint_dir(spark)
    pairs = spark.range(10).select(F.col("id").alias("position"))
    joined = pairs.join(assignment._numbered(pairs, ["position"], "_l", 0), "position")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
