"""Silver tables as lazy views over the raw tables."""

from collections.abc import Sequence
from functools import cache, cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.operators.conform import conform_to_schema
from cartilha.operators.frames import union_all
from cartilha.plans.silver import facts, integration, tables
from cartilha.plans.silver.targets import (
    MUNICIPAL_TARGET_LEVEL,
    TARGET_LEVELS,
    TargetLevel,
    current_targets,
    get_latest_targets,
)
from cartilha.session import map_concurrently
from cartilha.sources import files
from cartilha.sources.lake import Table
from cartilha.sources.readers import FolderSource, Source
from cartilha.sources.states import read_states, with_territory

# The raw tables that each silver table is derived from.
RAW_INPUTS = {
    tables.STUDENTS.name: ["alunos"],
    tables.MUNICIPAL_RESULTS.name: ["municipios"],
    tables.STATE_RESULTS.name: ["alfabetizacao"],
    tables.TARGETS.name: [level.table for level in TARGET_LEVELS],
    tables.TERRITORIES.name: ["municipios"],
    tables.NETWORKS.name: [],
    tables.INTEGRATION.name: ["municipios", MUNICIPAL_TARGET_LEVEL.table],
    tables.QUARANTINE.name: ["municipios", MUNICIPAL_TARGET_LEVEL.table],
}


class Refinery:
    """Derives silver tables on demand, without materializing them.

    A query on these views reads only the raw tables, columns and rows that it uses.
    ``located=False`` also skips the join that adds state and region.
    """

    def __init__(self, raw_source: Source, states_folder: str | None = None):
        self.spark = raw_source.spark
        self.raw_table = cache(raw_source.table)
        self._states_folder = states_folder

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create views over a directory containing the raw tables and the state lookup."""
        return cls(FolderSource(spark, data_dir), data_dir)

    def open(self, *table_names: str) -> None:
        """Prefetch the file listings of the given raw tables concurrently."""
        map_concurrently(self.spark, self.raw_table, table_names)

    @cached_property
    def states(self) -> DataFrame:
        return read_states(self.spark, self._states_folder)

    def students(self, located: bool = True) -> DataFrame:
        students_df = facts.refine_students(self.raw_table("alunos"))
        return with_territory(students_df, self.states) if located else students_df

    def results(self, located: bool = True) -> DataFrame:
        results_df = facts.refine_municipal_results(self.raw_table("municipios"))
        return with_territory(results_df, self.states) if located else results_df

    def state_results(self, located: bool = True) -> DataFrame:
        results_df = facts.refine_state_results(self.raw_table("alfabetizacao"))
        return (
            results_df.join(self.states, "sigla_uf", "left") if located else results_df
        )

    def targets(self, levels: Sequence[TargetLevel] = TARGET_LEVELS) -> DataFrame:
        self.open(*(level.table for level in levels))
        return union_all(
            get_latest_targets(self.raw_table(level.table), level) for level in levels
        )

    def current_targets(self, *years: int, levels: bool = False) -> DataFrame:
        """Return municipal-network targets in wide format for the given years (default: all)."""
        return current_targets(
            self.raw_table(MUNICIPAL_TARGET_LEVEL.table), years, levels
        )

    def integration(self, located: bool = True, levels: bool = True) -> DataFrame:
        self.open("municipios", MUNICIPAL_TARGET_LEVEL.table)
        return integration.join_results_to_targets(
            self.results(located), self.current_targets(levels=levels)
        )

    def integration_of(self, year: int) -> DataFrame:
        """Join one year's results to targets, reading one target column and no literacy level."""
        self.open("municipios", MUNICIPAL_TARGET_LEVEL.table)
        results_df = self.results().filter(F.col("ano") == year)
        return integration.join_results_to_targets(
            results_df, self.current_targets(year)
        )

    def quarantine(self, levels: bool = True) -> DataFrame:
        return integration.quarantine(self.integration(levels=levels))

    def territories(self) -> DataFrame:
        return facts.build_territory_dimension(self.results(located=False), self.states)

    def networks(self) -> DataFrame:
        return facts.build_network_dimension(self.spark)

    def editions(self, table: Table) -> dict[str, str]:
        """Return the current fingerprint of each raw input to a silver table."""
        return {
            name: files.fingerprint_input_files(self.raw_table(name))
            for name in RAW_INPUTS[table.name]
        }

    def read(self, table: Table) -> DataFrame:
        """Return a silver table conformed to its declared schema, as if read from the lake."""
        builders = {
            tables.STUDENTS.name: self.students,
            tables.MUNICIPAL_RESULTS.name: self.results,
            tables.STATE_RESULTS.name: self.state_results,
            tables.TARGETS.name: self.targets,
            tables.TERRITORIES.name: self.territories,
            tables.NETWORKS.name: self.networks,
            tables.INTEGRATION.name: self.integration,
            tables.QUARANTINE.name: self.quarantine,
        }
        return conform_to_schema(builders[table.name](), table.schema)
