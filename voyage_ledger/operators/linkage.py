"""Record linkage between the commercial tracker and the ERP exports.

Claims and estimates are "last row wins" look-ups, positions are linked to
voyages by a weighted match score, and the linked voyage back-fills missing
position values.  Latest-row look-ups are single hash aggregations with
`max_by` (partial aggregation before the shuffle, no sort), and position
scoring never enumerates all of a vessel's voyages: candidates are found by
equi-joins on the keys a high score requires.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyage_ledger import config
from voyage_ledger.functions import canonical_vessel_name, is_missing, strip


def latest_claim(staged_claims: DataFrame) -> DataFrame:
    """Latest demurrage claim per voyage reference: the row that comes last by
    workbook name, then sheet row, wins whole, even with NULL amounts."""
    last = F.max_by(
        F.struct("claimed_usd", "agreed_usd", "status"), F.struct("workbook", "row_no")
    )
    return (
        staged_claims.filter(F.col("voy_ref").isNotNull())
        .groupBy("voy_ref").agg(last.alias("c"))
        .select("voy_ref", "c.claimed_usd", "c.agreed_usd", "c.status")
    )


def _imputed_amount(factor: float) -> Column:
    chosen = F.coalesce(
        F.col("agreed_usd"),
        F.when(F.lower(strip("claim_status")) == "agreed", F.col("claimed_usd")),
        F.col("claimed_usd") * F.lit(factor),
    )
    return F.round(chosen, 2)


def laytime_with_claims(staged_laytime: DataFrame, claims: DataFrame,
                        factor: float = config.OPEN_CLAIM_FACTOR) -> DataFrame:
    """Every statement with its usable amount (NULL when there is none) and
    whether that amount was imputed from the latest claim."""
    c = claims.select(
        F.col("voy_ref").alias("voyage_id"), "claimed_usd", "agreed_usd",
        F.col("status").alias("claim_status"), F.lit(True).alias("_has_claim"),
    )
    j = staged_laytime.join(c, "voyage_id", "left")
    own = F.col("amount_usd").isNotNull()
    return j.select(
        *[F.col(x) for x in staged_laytime.columns if x != "amount_usd"],
        F.col("amount_usd").alias("stated_amount_usd"),
        F.when(own, F.col("amount_usd")).otherwise(_imputed_amount(factor)).alias("amount_usd"),
        (~own).alias("imputed"),
        "claimed_usd", "agreed_usd", "claim_status",
    )


def impute_laytime(staged_laytime: DataFrame, claims: DataFrame,
                   factor: float = config.OPEN_CLAIM_FACTOR) -> DataFrame:
    """Statements with a known or imputed amount: the statement's own number
    when it parses, else the claim's agreed amount, else the claimed amount
    when the claim is agreed, else `factor` × claimed, rounded to cents."""
    return (
        laytime_with_claims(staged_laytime, claims, factor)
        .filter(F.col("amount_usd").isNotNull())
        .select("laytime_id", "voyage_id", "amount_usd", "imputed")
    )


def statements_without_amount(staged_laytime: DataFrame, claims: DataFrame,
                              factor: float = config.OPEN_CLAIM_FACTOR) -> DataFrame:
    """Statements with neither an amount nor a usable claim, with the reason."""
    return (
        laytime_with_claims(staged_laytime, claims, factor)
        .filter(F.col("amount_usd").isNull())
        .select(
            "laytime_id", "voyage_id",
            F.when(F.col("claimed_usd").isNull() & F.col("agreed_usd").isNull(),
                   F.lit("no usable claim")).otherwise(F.lit("claim amount missing")).alias("reason"),
        )
    )


def vessels_by_name(staged_vessels: DataFrame) -> DataFrame:
    """One IMO per trimmed fleet name: the hull exported last wins."""
    return staged_vessels.groupBy(F.col("vessel_name").alias("vessel")).agg(
        F.max_by("imo_number", "row_no").alias("imo_number")
    )


def attach_imo(staged_positions: DataFrame, staged_vessels: DataFrame) -> DataFrame:
    """Each open position with its canonical vessel name and the IMO of the
    fleet hull of that name (NULL when none)."""
    named = staged_positions.withColumn("vessel", canonical_vessel_name("vessel_raw"))
    return named.join(vessels_by_name(staged_vessels), "vessel", "left")


# -- position to voyage scoring ------------------------------------------------

_EQ_TERMS = ("charterer", "load_port", "discharge_port", "grade")


def _position_keys(attached: DataFrame) -> DataFrame:
    """Eligible positions (no reference, a vessel and a charterer) with their
    match keys."""
    return attached.filter(
        F.col("voy_ref").isNull() & F.col("vessel").isNotNull() & F.col("charterer").isNotNull()
    ).select(
        "workbook", "row_no", "vessel",
        F.col("charterer"),
        F.coalesce(F.col("load_port"), F.lit("")).alias("load_port"),
        F.when(is_missing("disch_port"), F.lit(config.STS)).otherwise(F.col("disch_port")).alias("discharge_port"),
        F.col("grade"),
        F.col("qty_mt").alias("qty"),
    )


def _voyage_keys(staged_voyages: DataFrame) -> DataFrame:
    return staged_voyages.select(
        F.col("vessel_name").alias("vessel"), "charterer",
        F.coalesce(F.col("load_port"), F.lit("")).alias("load_port"),
        "discharge_port", F.col("cargo_grade").alias("grade"),
        F.col("cargo_qty_mt").alias("qty"), "voyage_id", F.col("row_no").alias("voyage_row_no"),
    )


def _pair_score(weights: Mapping[str, int], tolerance: float) -> Column:
    def same(name: str) -> Column:
        return F.coalesce(F.col(f"p_{name}") == F.col(f"v_{name}"), F.lit(False))

    pq, vq = F.col("p_qty"), F.col("v_qty")
    qty_ok = pq.isNotNull() & vq.isNotNull() & (vq > 0) & (F.abs(pq - vq) / vq <= F.lit(tolerance))
    terms = [
        (same("charterer"), weights["charterer"]),
        (F.lit(True), weights["vessel"]),
        (same("load_port"), weights["load_port"]),
        (same("discharge_port"), weights["discharge_port"]),
        (F.col("p_grade").isNotNull() & same("grade"), weights["grade"]),
        (F.coalesce(qty_ok, F.lit(False)), weights["quantity"]),
    ]
    total = F.lit(0)
    for cond, w in terms:
        total = total + F.when(cond, F.lit(w)).otherwise(F.lit(0))
    return total.cast("int")


def _blocking_key_sets(weights: Mapping[str, int], min_score: int) -> list[tuple[str, ...]]:
    """Minimal sets of equality terms that a pair scoring `min_score` or more
    must share, beyond the vessel.  Blocking on each set finds every such pair
    without comparing a vessel's positions with all of its voyages."""
    free = weights["vessel"] + weights["quantity"]
    needed = []
    for r in range(len(_EQ_TERMS) + 1):
        for keys in itertools.combinations(_EQ_TERMS, r):
            if free + sum(weights[k] for k in keys) >= min_score:
                if not any(set(n) <= set(keys) for n in needed):
                    needed.append(keys)
    return needed


def score_candidates(attached_positions: DataFrame, staged_voyages: DataFrame,
                     min_score: int = config.MATCH_THRESHOLD,
                     weights: Mapping[str, int] = config.MATCH_WEIGHTS,
                     tolerance: float = config.QUANTITY_TOLERANCE) -> DataFrame:
    """Pairs of an unreferenced position and a same-vessel voyage scoring at
    least `min_score`, with the score (workbook, row_no, voyage_id, score)."""
    pos = _position_keys(attached_positions)
    pos = pos.select(*[F.col(c).alias(f"p_{c}") for c in pos.columns])
    voy = _voyage_keys(staged_voyages)
    voy = voy.select(*[F.col(c).alias(f"v_{c}") for c in voy.columns])
    pairs = None
    for keys in _blocking_key_sets(weights, min_score):
        cond = [F.col(f"p_{c}") == F.col(f"v_{c}") for c in ("vessel",) + keys]
        block = pos.join(voy, cond)
        pairs = block if pairs is None else pairs.unionByName(block)
    scored = pairs.select(
        F.col("p_workbook").alias("workbook"), F.col("p_row_no").alias("row_no"),
        F.col("v_voyage_id").alias("voyage_id"), _pair_score(weights, tolerance).alias("score"),
    ).dropDuplicates(["workbook", "row_no", "voyage_id"])
    return scored.filter(F.col("score") >= min_score)


_SENTINEL = "\u0000"


def best_match(attached_positions: DataFrame, staged_voyages: DataFrame,
               weights: Mapping[str, int] = config.MATCH_WEIGHTS,
               tolerance: float = config.QUANTITY_TOLERANCE) -> DataFrame:
    """Top score of each eligible position over all same-vessel voyages and
    the earliest voyage (lowest row_no) reaching it.

    Rather than scoring every (position, voyage) pair of a vessel, it asks,
    for each of the 16 subsets of equality terms, whether some voyage of the
    vessel agrees on all of them (and, separately, also within the quantity
    band).  Voyages are reduced to one row per vessel and key values with a
    GROUPING SETS aggregation, so each position meets at most one row per
    subset, plus one per distinct nearby quantity.  The best satisfied subset
    is the top score, since any voyage agreeing on more terms satisfies a
    larger subset.
    """
    pos = _position_keys(attached_positions)
    voy = _voyage_keys(staged_voyages)
    subsets = [keys for r in range(len(_EQ_TERMS) + 1) for keys in itertools.combinations(_EQ_TERMS, r)]

    def expanded(df: DataFrame, skip_null_grade: bool) -> DataFrame:
        """One row per subset (gid) with the subset's keys and a sentinel for
        the others; a single generator over one scan, not 16 scans."""
        variants = []
        for gid, keys in enumerate(subsets):
            fields = [F.lit(gid).alias("gid"),
                      F.lit(weights["vessel"] + sum(weights[k] for k in keys)).alias("base")]
            for t in _EQ_TERMS:
                fields.append((F.col(t) if t in keys else F.lit(_SENTINEL)).alias(f"k_{t}"))
            ok = F.col("grade").isNotNull() if (skip_null_grade and "grade" in keys) else F.lit(True)
            variants.append(F.when(ok, F.struct(*fields)))
        rest = [c for c in df.columns if c not in _EQ_TERMS]
        return (
            df.select(*rest, F.explode(F.filter(F.array(*variants), lambda x: x.isNotNull())).alias("_g"))
            .select(*rest, "_g.*")
        )

    key_cols = ["gid", "vessel"] + [f"k_{t}" for t in _EQ_TERMS]
    first = F.min(F.struct("voyage_row_no", "voyage_id")).alias("first")
    many = F.count(F.lit(1)).alias("voyages")
    voy_x = expanded(voy, skip_null_grade=False)
    # Partial aggregation shrinks each subset to one row per vessel and key
    # values before the shuffle.
    exact_v = voy_x.groupBy(*key_cols).agg(first, many)
    log_step = F.log(F.lit(1.0 + tolerance))
    band_v = (
        voy_x.filter(F.col("qty") > 0).groupBy(*key_cols, "qty").agg(first, many)
        .withColumn("bucket", F.floor(F.log(F.col("qty")) / log_step).cast("long"))
    )

    # A position without a grade cannot satisfy a subset holding the grade.
    pos_x = expanded(pos, skip_null_grade=True)
    exact_hits = pos_x.join(exact_v, key_cols).select(
        "workbook", "row_no", F.col("base").alias("score"), "first", "voyages")
    # Quantity band: |p - v| / v <= tol  <=>  p/(1+tol) <= v <= p/(1-tol).
    # Buckets of width log(1 + tol) cover that interval in at most four
    # buckets; one more on each side absorbs rounding.
    lo = F.floor(F.log(F.col("qty") / (1.0 + tolerance)) / log_step).cast("long") - 1
    hi = F.floor(F.log(F.col("qty") / (1.0 - tolerance)) / log_step).cast("long") + 1
    pos_b = (
        pos_x.filter(F.col("qty").isNotNull() & (F.col("qty") > 0))
        .withColumn("bucket", F.explode(F.sequence(lo, hi)))
        .withColumnRenamed("qty", "p_qty")
    )
    band_hits = (
        pos_b.join(band_v, key_cols + ["bucket"])
        .filter(F.abs(F.col("p_qty") - F.col("qty")) / F.col("qty") <= F.lit(tolerance))
        .select("workbook", "row_no", (F.col("base") + F.lit(weights["quantity"])).alias("score"), "first",
                "voyages")
    )
    hits = exact_hits.unionByName(band_hits)
    # A voyage reaching the top score satisfies exactly one subset of that
    # score (any more agreement would score higher), so the voyages at the
    # top are the sum of the per-subset counts at that score.
    at_score = hits.groupBy("workbook", "row_no", "score").agg(
        F.min("first").alias("first"), F.sum("voyages").alias("voyages"))
    best = at_score.groupBy("workbook", "row_no").agg(
        F.max_by(F.struct("score", "first", "voyages"), "score").alias("b"))
    return pos.select("workbook", "row_no").join(best, ["workbook", "row_no"], "left").select(
        "workbook", "row_no",
        F.col("b.score").cast("int").alias("top_score"),
        F.col("b.first.voyage_id").alias("best_voyage_id"),
        F.coalesce(F.col("b.voyages") > 1, F.lit(False)).alias("ambiguous"),
    )


def link_positions(attached_positions: DataFrame, staged_voyages: DataFrame,
                   threshold: int = config.MATCH_THRESHOLD,
                   weights: Mapping[str, int] = config.MATCH_WEIGHTS,
                   tolerance: float = config.QUANTITY_TOLERANCE) -> DataFrame:
    """Each eligible position with its top score and, when that reaches
    `threshold`, the voyage reaching it (ties to the lowest row_no).
    `ambiguous` marks positions whose top score is reached by more than one
    voyage; the link is still made, to the earliest of them."""
    best = best_match(attached_positions, staged_voyages, weights, tolerance)
    return best.select(
        "workbook", "row_no", "top_score",
        F.when(F.col("top_score") >= threshold, F.col("best_voyage_id")).alias("voy_ref"),
        "ambiguous",
    )


def backfill_positions(attached_positions: DataFrame, links: DataFrame,
                       staged_voyages: DataFrame, staged_invoices: DataFrame) -> DataFrame:
    """Cleaned open positions: canonical vessel and IMO, the given or linked
    voyage reference, a missing discharge port as `STS`, and a NULL grade,
    quantity or WS rate filled from the referenced voyage and its invoice."""
    linked = attached_positions.join(
        links.select("workbook", "row_no", F.col("voy_ref").alias("_linked")), ["workbook", "row_no"], "left"
    ).withColumn("voy_ref", F.coalesce(F.col("voy_ref"), F.col("_linked")))
    voyage_vals = staged_voyages.select(
        F.col("voyage_id").alias("voy_ref"), F.col("cargo_grade").alias("_grade"),
        F.col("cargo_qty_mt").alias("_qty"), F.lit(True).alias("_known"),
    )
    invoice_ws = staged_invoices.groupBy(F.col("voyage_id").alias("voy_ref")).agg(
        F.max_by("worldscale_points", "invoice_id").alias("_ws")
    )
    j = linked.join(voyage_vals, "voy_ref", "left").join(invoice_ws, "voy_ref", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    return j.select(
        "workbook", "row_no", "vessel_raw", "vessel", "imo_number", "voy_ref", "charterer", "load_port",
        F.when(is_missing("disch_port"), F.lit(config.STS)).otherwise(F.col("disch_port")).alias("disch_port"),
        F.when(known, F.coalesce("grade", "_grade")).otherwise(F.col("grade")).alias("grade"),
        F.when(known, F.coalesce("qty_mt", "_qty")).otherwise(F.col("qty_mt")).alias("qty_mt"),
        F.when(known, F.coalesce("ws_rate", "_ws")).otherwise(F.col("ws_rate")).alias("ws_rate"),
        "est_tce_usd_day", "status", "notes",
    )


def estimated_tce(positions: DataFrame) -> DataFrame:
    """Latest non-NULL tracker TCE estimate per voyage reference, the last
    row by workbook name, then sheet row."""
    return (
        positions.filter(F.col("voy_ref").isNotNull() & F.col("est_tce_usd_day").isNotNull())
        .groupBy("voy_ref")
        .agg(F.max_by("est_tce_usd_day", F.struct("workbook", "row_no")).alias("est_tce"))
    )
