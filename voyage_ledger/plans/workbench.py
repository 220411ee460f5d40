"""The voyage workbench: every table of the pipeline as a lazy DataFrame.

A `Workbench` opens the raw tables of one landing folder and builds each
derived table on first use from the operators, so a report plan contains
exactly the steps it needs and Catalyst optimises it as one query.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from voyage_ledger import config
from voyage_ledger.operators import cleaning, dimensions, facts, linkage, staging
from voyage_ledger.operators.joins import broadcast_if_small
from voyage_ledger.session import ensure_checkpoint_dir
from voyage_ledger.sources.tables import RawTables


class Workbench:
    """Tables that several steps read (linked positions, dimensions, the
    per-voyage base and P&L) are kept once computed, according to `keep`:

    - "checkpoint" (default): written to the session's shared checkpoint
      folder, which cuts the lineage, so later plans start from a small leaf
      and a lost executor costs no recomputation of the steps before;
    - "persist": cached in memory, spilling to disk, recomputed from lineage
      if an executor holding them is lost;
    - "none": every plan is built from the raw tables.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None = None, fmt: str = "parquet",
                 raw: RawTables | None = None, keep: str = "checkpoint",
                 rates: Mapping[str, str] = config.FX_RATES_TO_USD):
        self.spark = spark
        self.raw = raw or RawTables(spark, source_dir, fmt)
        self.keep = keep
        self.rates = rates
        self._kept: list[DataFrame] = []
        if keep == "checkpoint":
            ensure_checkpoint_dir(spark)

    def _stored(self, df: DataFrame) -> DataFrame:
        if self.keep == "checkpoint":
            return df.checkpoint(eager=True)
        if self.keep == "persist":
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._kept.append(df)
        return df

    def _keep(self, df: DataFrame) -> DataFrame:
        """A finished table that grows with the landed ones.  Like those, a join
        shuffles it; its estimated size never sends it whole to every task."""
        return self._stored(df).hint("merge")

    def _dimension(self, df: DataFrame) -> DataFrame:
        """A finished dimension; joining one of bounded size moves no facts."""
        return broadcast_if_small(self._stored(df))

    def release(self) -> None:
        """Drop every table this workbench kept."""
        for df in self._kept:
            df.unpersist()
        self._kept.clear()

    # -- staging -------------------------------------------------------------
    @cached_property
    def stage_voyages(self) -> DataFrame:
        return staging.stage_voyages(self.raw["voyages"])

    @cached_property
    def stage_vessels(self) -> DataFrame:
        return staging.stage_vessels(self.raw["vessels"])

    @cached_property
    def stage_invoices(self) -> DataFrame:
        return staging.stage_invoices(self.raw["freight_invoices"])

    @cached_property
    def stage_port_costs(self) -> DataFrame:
        return staging.stage_port_costs(self.raw["port_costs"])

    @cached_property
    def stage_bunker_stems(self) -> DataFrame:
        return staging.stage_bunker_stems(self.raw["bunker_stems"])

    @cached_property
    def stage_laytime(self) -> DataFrame:
        return staging.stage_laytime(self.raw["laytime_statements"])

    @cached_property
    def stage_flat_rates(self) -> DataFrame:
        return staging.stage_flat_rates(self.raw["flat_rates"])

    @cached_property
    def stage_open_positions(self) -> DataFrame:
        return self._keep(staging.stage_open_positions(self.raw["tracker_rows"]))

    @cached_property
    def stage_demurrage_claims(self) -> DataFrame:
        return staging.stage_demurrage_claims(self.raw["tracker_rows"])

    @cached_property
    def stage_bunker_budget(self) -> DataFrame:
        return staging.stage_bunker_budget(self.raw["tracker_rows"])

    # -- cleaning and linkage ------------------------------------------------
    @cached_property
    def usd_port_lines(self) -> DataFrame:
        return cleaning.usd_port_lines(self.stage_port_costs, self.rates)

    @cached_property
    def convert_to_usd(self) -> DataFrame:
        return cleaning.convert_to_usd(self.stage_port_costs, self.rates)

    @cached_property
    def latest_claim(self) -> DataFrame:
        return self._keep(linkage.latest_claim(self.stage_demurrage_claims))

    @cached_property
    def laytime_with_claims(self) -> DataFrame:
        return linkage.laytime_with_claims(self.stage_laytime, self.latest_claim)

    @cached_property
    def impute_laytime(self) -> DataFrame:
        return linkage.impute_laytime(self.stage_laytime, self.latest_claim)

    @cached_property
    def attach_imo(self) -> DataFrame:
        return self._keep(linkage.attach_imo(self.stage_open_positions, self.stage_vessels))

    @cached_property
    def link_positions(self) -> DataFrame:
        return self._keep(linkage.link_positions(self.attach_imo, self.stage_voyages))

    @cached_property
    def backfill_positions(self) -> DataFrame:
        return self._keep(linkage.backfill_positions(self.attach_imo, self.link_positions, self.stage_voyages,
                                          self.stage_invoices))

    @cached_property
    def estimated_tce(self) -> DataFrame:
        return linkage.estimated_tce(self.backfill_positions)

    # -- dimensions ----------------------------------------------------------
    @cached_property
    def dim_port(self) -> DataFrame:
        return self._dimension(dimensions.dim_port(self.stage_voyages, self.stage_bunker_stems, self.stage_port_costs,
                                                   self.backfill_positions))

    @cached_property
    def dim_vessel(self) -> DataFrame:
        return self._dimension(dimensions.dim_vessel(self.stage_vessels))

    @cached_property
    def dim_charterer(self) -> DataFrame:
        return self._dimension(dimensions.dim_charterer(self.stage_voyages))

    @cached_property
    def dim_cargo(self) -> DataFrame:
        return self._dimension(dimensions.dim_cargo(self.stage_voyages))

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.stage_voyages, self.stage_invoices, self.stage_bunker_stems,
                                   self.stage_port_costs, self.stage_laytime)

    # -- facts ---------------------------------------------------------------
    @cached_property
    def bunker_per_voyage(self) -> DataFrame:
        return facts.bunker_per_voyage(self.stage_bunker_stems)

    @cached_property
    def port_costs_per_voyage(self) -> DataFrame:
        return facts.port_costs_per_voyage(self.usd_port_lines)

    @cached_property
    def resolve_port_keys(self) -> DataFrame:
        return facts.resolve_port_keys(self.stage_voyages, self.dim_port)

    @cached_property
    def voyage_base(self) -> DataFrame:
        return self._keep(facts.voyage_base(
            self.stage_voyages, self.stage_invoices, self.laytime_with_claims, self.bunker_per_voyage,
            self.stage_port_costs, self.usd_port_lines, self.estimated_tce, self.dim_charterer,
            self.dim_cargo, self.resolve_port_keys,
        ))

    @cached_property
    def enrich_voyages(self) -> DataFrame:
        return facts.enrich_voyages(self.voyage_base)

    @cached_property
    def unsound_voyages(self) -> DataFrame:
        return facts.unsound_voyages(self.voyage_base)

    @cached_property
    def split_legs(self) -> DataFrame:
        return facts.split_legs(self.voyage_base)

    @cached_property
    def voyage_legs(self) -> DataFrame:
        return self._keep(facts.voyage_legs(self.voyage_base))

    @cached_property
    def voyage_pnl_full(self) -> DataFrame:
        return self._keep(facts.voyage_pnl_full(self.voyage_base, self.dim_vessel))

    @cached_property
    def voyage_pnl(self) -> DataFrame:
        return facts.voyage_pnl(self.voyage_pnl_full)

    @cached_property
    def voyage_star_full(self) -> DataFrame:
        return self._keep(facts.voyage_star_full(self.voyage_pnl_full, self.dim_vessel, self.dim_cargo,
                                      self.dim_charterer, self.dim_port))

    @cached_property
    def voyage_star(self) -> DataFrame:
        return facts.voyage_star(self.voyage_star_full)
