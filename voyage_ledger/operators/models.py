"""Learned estimates with Spark MLlib: the probability that a laytime
statement is disputed, and a voyage TCE estimate from fixture terms.

Both are trained and scored as distributed pipelines (feature assembly,
one-hot encoding, a linear model fitted by L-BFGS over the partitions); the
hold-out rule is a deterministic function of the id, so a run is
reproducible.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def holdout(id_col: str) -> F.Column:
    """Rows whose id ends in 0 or 5 are held out of training."""
    return F.substring(F.col(id_col), -1, 1).isin("0", "5")


def _pipeline(categorical: list[str], numeric: list[str], model) -> Pipeline:
    idx = [f"{c}_idx" for c in categorical]
    vec = [f"{c}_vec" for c in categorical]
    filled = [f"{c}_f" for c in numeric]
    stages = []
    if categorical:
        stages.append(StringIndexer(inputCols=categorical, outputCols=idx, handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"))
    if numeric:
        stages.append(Imputer(inputCols=numeric, outputCols=filled, strategy="median"))
    stages.append(VectorAssembler(inputCols=vec + filled, outputCol="features", handleInvalid="keep"))
    stages.append(model)
    return Pipeline(stages=stages)


def dispute_features(staged_laytime: DataFrame, staged_voyages: DataFrame) -> DataFrame:
    """Statement hours, amounts and parties, with the voyage's charterer and
    ship-to-ship flag; the label is the statement's disputed flag."""
    v = staged_voyages.select("voyage_id", F.col("sts_transfer").cast("double").alias("sts"),
                              F.col("laden_days"), F.col("ballast_days"))
    net = F.col("net_hours")
    stype = F.lower(F.coalesce(F.col("statement_type"), F.lit("")))
    return staged_laytime.join(v, "voyage_id", "left").select(
        "laytime_id", F.col("disputed").cast("double").alias("label"),
        F.coalesce(F.col("statement_type"), F.lit("none")).alias("statement_type"),
        F.coalesce(F.col("counterparty"), F.lit("none")).alias("counterparty"),
        "allowed_hours", "used_hours", "net_hours", "demurrage_rate_usd_day",
        F.abs("amount_usd").alias("abs_amount"),
        F.col("amount_usd").isNull().cast("double").alias("amount_missing"),
        # A statement type that contradicts the sign of the net hours.
        (((net < 0) & stype.contains("despatch")) | ((net > 0) & stype.contains("demurrage"))).cast("double").alias("contradiction"),
        (F.col("counterparty") != F.col("charterer")).cast("double").alias("third_party"),
        "sts", "laden_days", "ballast_days",
    )


def dispute_risk_model(staged_laytime: DataFrame, staged_voyages: DataFrame, seed: int = 7) -> DataFrame:
    """Probability that each held-out statement is disputed, from a logistic
    regression trained on the other statements."""
    data = dispute_features(staged_laytime, staged_voyages)
    numeric = ["allowed_hours", "used_hours", "net_hours", "demurrage_rate_usd_day", "abs_amount",
               "amount_missing", "contradiction", "third_party", "sts", "laden_days", "ballast_days"]
    data = data.select(*[F.col(c).cast("double").alias(c) if c in numeric else F.col(c) for c in data.columns])
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                            standardization=True)
    model = _pipeline(["statement_type"], numeric, lr).fit(data.filter(~holdout("laytime_id")))
    scored = model.transform(data.filter(holdout("laytime_id")))
    return scored.select("laytime_id", vector_to_array("probability")[1].alias("dispute_probability"))


def tce_features(staged_voyages: DataFrame, staged_invoices: DataFrame, pnl: DataFrame) -> DataFrame:
    """Terms known when a voyage is fixed: route and regions, cargo grade and
    quantity, vessel type, CP month, planned days, Worldscale points and flat
    rate (invoice values), and the freight they imply per day."""
    inv = staged_invoices.groupBy("voyage_id").agg(
        F.min_by(F.struct("worldscale_points", "flat_rate_usd_per_mt"), "invoice_id").alias("i"))
    days = F.col("laden_days") + F.col("ballast_days")
    ws, flat = F.col("i.worldscale_points"), F.col("i.flat_rate_usd_per_mt")
    freight = ws / 100 * flat * F.col("cargo_qty_mt")
    return (
        staged_voyages.join(inv, "voyage_id", "left")
        .join(pnl.select("voyage_id", F.col("tce_usd").alias("label")), "voyage_id", "left")
        .select(
            "voyage_id", "label",
            F.coalesce("load_region", F.lit("none")).alias("load_region"),
            F.coalesce("discharge_region", F.lit("none")).alias("discharge_region"),
            F.coalesce("cargo_grade", F.lit("none")).alias("cargo_grade"),
            F.coalesce(F.upper("vessel_type"), F.lit("none")).alias("vessel_type"),
            F.month("cp_date").cast("double").alias("cp_month"),
            "cargo_qty_mt", "laden_days", "ballast_days",
            ws.alias("ws_points"), flat.alias("flat_rate"),
            F.when(days > 0, freight / days).alias("freight_per_day"),
        )
    )


def tce_estimate_model(staged_voyages: DataFrame, staged_invoices: DataFrame, pnl: DataFrame,
                       seed: int = 7) -> DataFrame:
    """Predicted TCE of each held-out voyage with a known TCE, from
    gradient-boosted trees trained on the other voyages."""
    data = tce_features(staged_voyages, staged_invoices, pnl)
    numeric = ["cp_month", "cargo_qty_mt", "laden_days", "ballast_days", "ws_points", "flat_rate", "freight_per_day"]
    train = data.filter(~holdout("voyage_id") & F.col("label").isNotNull())
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=60, maxDepth=4, stepSize=0.1, seed=seed)
    model = _pipeline(["load_region", "discharge_region", "vessel_type"], numeric, gbt).fit(train)
    test = data.filter(holdout("voyage_id") & F.col("label").isNotNull())
    return model.transform(test).select("voyage_id", F.col("prediction").alias("predicted_tce"))
