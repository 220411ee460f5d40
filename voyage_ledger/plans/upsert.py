"""Incremental mart maintenance: merge a later batch of exports into a
published mart.

A batch is built like a full mart (its own workbench), then merged by leg
voyage id: a voyage in the batch loses its earlier legs and gets those that the
batch has for it, none if it has become unsound; all others are kept.  The leg
fact lies in buckets, of which a merge rewrites only those that the batch
touches.  Dimension keys new to the mart get ids after the current maximum, so
existing ids never change; batch legs are re-pointed to the merged ids by
key.  Each merge is a new version that is published when it is complete, so a
stop leaves the previous version current and re-running the batch gives the
same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voyage_ledger.operators.sequence import dense_number
from voyage_ledger.plans.jobs import current_version, legs_table, merged_legs, new_version, publish
from voyage_ledger.plans.workbench import Workbench
from voyage_ledger.session import files_below
from voyage_ledger.sources.tables import RawTables

_DIM_KEYS = {
    "dim_port": ("port_id", ["port_name", "country", "region", "is_virtual_port"]),
    "dim_charterer": ("charterer_id", ["charterer_name"]),
    "dim_cargo": ("cargo_id", ["cargo_grade"]),
}


def _key_match(a: DataFrame, b: DataFrame, keys: list[str]):
    return [a[k].eqNullSafe(b[k]) for k in keys]


def _extend_dim(existing: DataFrame | None, batch: DataFrame, id_col: str, keys: list[str]) -> DataFrame:
    """Existing rows unchanged; keys new to the dimension numbered after the
    current maximum id, in key order."""
    if existing is None:
        return batch
    new = batch.join(existing, _key_match(batch, existing, keys), "left_anti").select(*keys)
    start = existing.select(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    w = Window.orderBy(*[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    added = new.select((start + F.row_number().over(w)).cast("int").alias(id_col), *keys)
    return existing.select(id_col, *keys).unionByName(added)


def _remap(legs: DataFrame, batch_dim: DataFrame, merged_dim: DataFrame, id_col: str, keys: list[str],
           leg_cols: list[str]) -> DataFrame:
    """Replace batch dimension ids in `leg_cols` by the merged ids of the same key."""
    mapping = batch_dim.alias("b").join(merged_dim.alias("m"), [F.col(f"b.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys]).select(
        F.col(f"b.{id_col}").alias("_old"), F.col(f"m.{id_col}").alias("_new"))
    for c in leg_cols:
        m = mapping.select(F.col("_old").alias(c), F.col("_new").alias(f"_{c}"))
        legs = legs.join(m, c, "left").withColumn(c, F.col(f"_{c}")).drop(f"_{c}")
    return legs


def merge_voyage_legs(spark: SparkSession, mart_dir: str, batch: RawTables, version: str | None = None) -> DataFrame:
    """Merge one batch into the mart at `mart_dir` and publish it as `version`,
    by default under a new name; a folder that holds files is never written
    to.  Returns the merged leg fact."""
    root = mart_dir.rstrip("/")
    version = version or new_version()
    if files_below(spark, f"{root}/{version}"):
        raise FileExistsError(f"{root}/{version} holds an earlier version")
    cur = current_version(spark, root)
    wb = Workbench(spark, raw=batch)
    legs = wb.voyage_legs
    dims: dict[str, DataFrame] = {}
    for name, (id_col, keys) in _DIM_KEYS.items():
        existing = spark.read.parquet(f"{root}/{cur}/{name}") if cur else None
        dims[name] = _extend_dim(existing, getattr(wb, name), id_col, keys).checkpoint(eager=True)
    cols = legs.columns
    legs = _remap(legs, wb.dim_port, dims["dim_port"], "port_id", _DIM_KEYS["dim_port"][1],
                  ["origin_port_id", "destination_port_id"])
    legs = _remap(legs, wb.dim_charterer, dims["dim_charterer"], "charterer_id", ["charterer_name"], ["charterer_id"])
    legs = _remap(legs, wb.dim_cargo, dims["dim_cargo"], "cargo_id", ["cargo_grade"], ["cargo_id"])
    legs = legs.select(*cols)
    table = legs_table(spark, root)
    base = merged_legs(spark, root, cur) if cur else 0
    if base is None:
        # The version before was built in full: its legs are put into buckets first.
        table.merge(spark.read.parquet(f"{root}/{cur}/voyage_legs"), base=0)
        base = table.manifest()["number"]
    old = table.read(base)
    # Replaced legs keep their id; new legs are numbered after the maximum.
    ends = F.explode(F.array(F.lit("-L"), F.lit("-B")))
    keys = wb.stage_voyages.select("voyage_id", ends.alias("end")).select(F.concat("voyage_id", "end").alias("voyage_id")).distinct()
    start = old.select(F.coalesce(F.max("leg_id"), F.lit(0))).scalar() if cur else F.lit(0)
    legs = legs.join(old.select("voyage_id", F.col("leg_id").alias("_old_id")), "voyage_id", "left").checkpoint(eager=True)
    known = legs.filter(F.col("_old_id").isNotNull()).withColumn("leg_id", F.col("_old_id"))
    fresh = dense_number(legs.filter(F.col("_old_id").isNull()), "leg_id", "_n").withColumn("leg_id", start + F.col("_n"))
    legs = known.select(*cols).unionByName(fresh.select(*cols))
    table.merge(keys.join(legs, "voyage_id", "left"), gone=F.col("leg_id").isNull(), base=base)
    merged = table.manifest()["number"]

    vessels, dates = wb.dim_vessel, wb.dim_date
    if cur:
        vessels = (spark.read.parquet(f"{root}/{cur}/dim_vessel")
                   .join(wb.dim_vessel.select("imo_number"), "imo_number", "left_anti").unionByName(wb.dim_vessel))
        dates = spark.read.parquet(f"{root}/{cur}/dim_date").unionByName(wb.dim_date).distinct()
    vdir = f"{root}/{version}"
    vessels.write.parquet(f"{vdir}/dim_vessel")
    dates.write.parquet(f"{vdir}/dim_date")
    for name, df in dims.items():
        df.write.parquet(f"{vdir}/{name}")
    spark.range(merged, merged + 1).coalesce(1).write.parquet(f"{vdir}/merged_legs")
    publish(spark, root, version)
    return table.read(merged)
