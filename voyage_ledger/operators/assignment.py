"""One voyage for each open position, chosen for all of them together.

Linking every position to its own best voyage sends repeat fixtures of a vessel
to the same one.  Pairs that hang together, by common positions and voyages, are
decided together.  Most such groups are small, and one task decides many of them.
In large ones positions bid for voyages in an auction (Bertsekas, "The auction
algorithm", 1988): each bids for what is worth most to it at the current prices,
and as much as it may without regret.  Every round is a join and two grouped
maxima over all large groups at once.
"""

from __future__ import annotations

from collections import defaultdict, deque

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voyage_ledger.operators.graph import component_labels
from voyage_ledger.session import ensure_checkpoint_dir, free_unused

#: Pairs in a group that one task may decide.
GROUP_PAIRS = 2000
#: By how much the least raise of a bid shrinks from one auction to the next.
_FINER = 6


def _numbered(pairs: DataFrame, keys: list[str], name: str, odd: int) -> DataFrame:
    """The different keys, each with a number; odd ones for one side.  There may
    be as many as pairs, so a join shuffles them."""
    return pairs.select(*keys).distinct().withColumn(
        name, F.monotonically_increasing_id() * 2 + odd).checkpoint(eager=True).hint("merge")


def _round(options: DataFrame, market: DataFrame, least: int) -> DataFrame:
    """Everyone without an object bids once; each object goes to its best bid.

    `options` has (bidder, object, worth), `market` (object, price, owner)."""
    placed = market.filter("owner is not null").select(F.col("owner").alias("bidder"))
    open_options = options.join(placed, "bidder", "left_anti").join(market.select("object", "price"), "object")
    values = open_options.withColumn("value", F.col("worth") - F.col("price"))
    order = Window.partitionBy("bidder").orderBy(F.desc("value"), "object")
    top = values.withColumn("nth", F.row_number().over(order)).filter("nth <= 2")
    bids = top.groupBy("bidder").agg(
        F.min_by(F.struct("object", "worth"), "nth").alias("best"), F.min("value").alias("second")).select(
        "bidder", F.col("best.object").alias("object"), (F.col("best.worth") - F.col("second") + least).alias("bid"))
    won = bids.groupBy("object").agg(F.max(F.struct("bid", "bidder")).alias("won"))
    return market.join(won, "object", "left").select(
        "object", F.coalesce("won.bid", "price").alias("price"), F.coalesce("won.bidder", "owner").alias("owner"))


def _auction(edges: DataFrame) -> DataFrame:
    """The pairs (_l, _r) of a best choice among `edges` (_l, _r, _score).

    Every key of both sides bids, for its partners or for staying alone, and is
    bid for.  So all find a place, and the half in which left keys bid is a best
    choice.  Auctions with ever smaller raises follow each other until what the
    bidders could still gain adds up to less than one point of score.
    """
    nodes = edges.select(F.explode(F.array("_l", "_r")).alias("object")).distinct()
    number, highest = nodes.count(), edges.agg(F.max("_score")).first()[0]
    # In units so small that a raise of one for everybody stays below one point.
    point = number + 1
    worth = (F.col("_score").cast("long") * point).alias("worth")
    options = (edges.select(F.col("_l").alias("bidder"), F.col("_r").alias("object"), worth)
               .unionByName(edges.select(F.col("_r").alias("bidder"), F.col("_l").alias("object"), worth))
               .unionByName(nodes.select(F.col("object").alias("bidder"), "object", F.lit(0).cast("long").alias("worth")))
               .checkpoint(eager=True))
    market = nodes.select("object", F.lit(0).cast("long").alias("price"),
                          F.lit(None).cast("long").alias("owner")).checkpoint(eager=True)
    least = max(1, int(highest) * point // _FINER)
    while True:
        while not market.filter("owner is null").isEmpty():
            market = _round(options, market, least).checkpoint(eager=True)
        free_unused(edges.sparkSession)
        # What each owner would gain by the object that is worth most to it now.
        values = options.join(market, "object").withColumn("value", F.col("worth") - F.col("price"))
        regrets = values.groupBy("bidder").agg(
            (F.max("value") - F.max(F.when(F.col("owner") == F.col("bidder"), F.col("value")))).alias("regret"))
        regrets = regrets.checkpoint(eager=True)
        if least == 1 or regrets.agg(F.sum("regret")).first()[0] < point:
            return market.select(F.col("owner").alias("_l"), F.col("object").alias("_r"))
        least = max(1, least // _FINER)
        content = regrets.filter(F.col("regret") <= least).select(F.col("bidder").alias("owner"), F.lit(True).alias("stays"))
        market = market.join(content, "owner", "left").select(
            "object", "price", F.when(F.col("stays"), F.col("owner")).alias("owner")).checkpoint(eager=True)


def _decide(group: pd.DataFrame) -> pd.DataFrame:
    """A best choice in one small group.  Left keys join one after the other;
    each takes the most rewarding chain of moves, which ends with a free right key
    or with somebody who gives up theirs."""
    scores = defaultdict(dict)
    for left, right, score in group.sort_values(["_l", "_r"])[["_l", "_r", "_score"]].itertuples(index=False):
        scores[left][right] = score
    holder: dict[int, int] = {}
    for new in scores:
        gain, pushed_by, waiting = {new: 0}, {}, deque([new])
        while waiting:
            left = waiting.popleft()
            for right, score in scores[left].items():
                other = holder.get(right)
                if other is None or other == left:
                    continue
                total = gain[left] + score - scores[other][right]
                if total > gain.get(other, float("-inf")):
                    gain[other], pushed_by[other] = total, (left, right)
                    waiting.append(other)
        ends = [(total, left, None) for left, total in gain.items()]
        ends += [(gain[left] + s, left, right) for left in gain for right, s in scores[left].items() if right not in holder]
        _, left, free = max(ends, key=lambda end: end[0])
        if free is not None:
            holder[free] = left
        while left != new:
            left, right = pushed_by[left]
            holder[right] = left
    return pd.DataFrame({"_l": list(holder.values()), "_r": list(holder)}, dtype="int64")


def best_assignment(pairs: DataFrame, left: list[str], right: list[str], score: str = "score",
                    group_pairs: int = GROUP_PAIRS) -> DataFrame:
    """Rows of `pairs` in which no left and no right key comes twice and whose
    scores add up to the greatest possible sum.

    `pairs` has one row per left and right key; scores are whole, and those of 0
    or less are never chosen.  Which of several best choices is returned is open.
    Groups of more than `group_pairs` pairs are decided by auction.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    pairs = pairs.filter(F.col(score) > 0).checkpoint(eager=True)
    lefts, rights = _numbered(pairs, left, "_l", 0), _numbered(pairs, right, "_r", 1)
    edges = pairs.join(lefts, left).join(rights, right).withColumn("_score", F.col(score)).checkpoint(eager=True).hint("merge")
    groups = component_labels(edges, "_l", "_r").select(F.col("node").alias("_l"), F.col("component").alias("_group"))
    links = edges.select("_l", "_r", "_score").join(groups, "_l")
    sizes = links.groupBy("_group").agg(F.count(F.lit(1)).alias("_pairs")).hint("merge")
    links = links.join(sizes, "_group").checkpoint(eager=True)
    small = links.filter(F.col("_pairs") <= group_pairs)
    chosen = small.groupBy("_group").applyInPandas(_decide, "_l long, _r long")
    large = links.filter(F.col("_pairs") > group_pairs)
    if not large.isEmpty():
        chosen = chosen.unionByName(_auction(large))
    return edges.join(chosen, ["_l", "_r"], "left_semi").select(*pairs.columns)


def assign_positions(candidates: DataFrame, staged_positions: DataFrame) -> DataFrame:
    """(workbook, row_no, voyage_id, score): a voyage of its own for as many open
    positions as the greatest sum of scores allows.  Voyages that a position
    names already are taken.  `candidates` has the scored pairs."""
    taken = staged_positions.filter("voy_ref is not null").select(F.col("voy_ref").alias("voyage_id"))
    return best_assignment(candidates.join(taken, "voyage_id", "left_anti").select("workbook", "row_no", "voyage_id", "score"),
                           ["workbook", "row_no"], ["voyage_id"])
