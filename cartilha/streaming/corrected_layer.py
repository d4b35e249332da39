"""Propagate all three correction feeds through the silver layer to the gold layer."""

from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.domain import (
    FINAL_TARGET_YEAR,
    FIRST_TARGET_YEAR,
    MUNICIPAL_LEVEL,
    MUNICIPAL_NETWORK,
)
from cartilha.operators.conform import conform_to_schema
from cartilha.operators.frames import create_literal_df, union_all
from cartilha.plans.gold.build import build_gold
from cartilha.plans.silver import tables
from cartilha.plans.silver.build import refresh_stale_tables
from cartilha.plans.silver.facts import (
    add_student_flags,
    build_territory_dimension,
    with_network,
)
from cartilha.plans.silver.integration import join_results_to_targets, quarantine
from cartilha.plans.silver.refinery import Refinery
from cartilha.plans.silver.targets import (
    LITERACY_LEVEL_COLUMN,
    TARGET_COLUMN,
    is_municipal_network_target,
)
from cartilha.session import map_concurrently, run_concurrently
from cartilha.sources.event_log import EventLog
from cartilha.sources.lake import BRONZE, SILVER, Lake, Table
from cartilha.sources.readers import Source
from cartilha.sources.schemas import REFINED_RESULT_KEY
from cartilha.sources.states import read_states, with_territory
from cartilha.streaming.consumer import Consumer
from cartilha.streaming.messages import CURRENT_TARGETS, TargetRevisions
from cartilha.streaming.upserts import ResultUpserts, StudentUpserts, UpsertConsumer

FOLDER = (SILVER, "corrections")


class _BronzeLandingConsumer(Consumer):
    """A consumer that also lands its events in bronze, deduplicated but not validated."""

    def __init__(self, lake: Lake):
        super().__init__(lake)
        path = lake.path(BRONZE, "feeds", self.folder[-1])
        self.landed = EventLog(
            self.spark, path, self.feed, identifier=self.feed.names[0]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        process_batch = super().process
        run_concurrently(
            self.spark,
            lambda: self.landed.append(batch),
            lambda: process_batch(batch, batch_id),
        )


class _FactCorrections(_BronzeLandingConsumer, UpsertConsumer):
    """Stores corrections to a silver fact table in its schema, without copying the table."""

    fact: ClassVar[Table]

    def __init__(self, lake: Lake, states: DataFrame):
        super().__init__(lake)
        self.states = states

    def seed(self, raw: Source) -> None:
        self.table.seed(create_literal_df(self.spark, [], self.fact.schema))


class _StudentCorrections(_FactCorrections, StudentUpserts):
    folder = (*FOLDER, "eventos_aluno")
    fact = tables.STUDENTS

    def refine(self, events: DataFrame) -> DataFrame:
        return with_territory(add_student_flags(with_network(events)), self.states)


class _ResultCorrections(_FactCorrections, ResultUpserts):
    folder = (*FOLDER, "eventos_indicador")
    fact = tables.MUNICIPAL_RESULTS
    stored_key = REFINED_RESULT_KEY

    def refine(self, events: DataFrame) -> DataFrame:
        results = with_network(events).withColumn(
            "tem_distribuicao_nivel", F.lit(False)
        )
        return with_territory(results, self.states)


class _TargetCorrections(_BronzeLandingConsumer, TargetRevisions):
    folder = (*FOLDER, "mensagens_metas")

    def seed(self, raw: Source) -> None:
        self.targets.create(CURRENT_TARGETS, raw.table("metas_municipios").count())

    def applied_to(self, targets: DataFrame) -> DataFrame:
        """Apply revisions. Years outside the plan get a null target but keep their municipality."""
        is_plan_year = F.col("ano_meta").between(FIRST_TARGET_YEAR, FINAL_TARGET_YEAR)
        labels = {
            "nivel_territorial": F.lit(MUNICIPAL_LEVEL),
            "rede": F.lit(MUNICIPAL_NETWORK),
        }
        target_override = {TARGET_COLUMN: F.when(is_plan_year, F.col(TARGET_COLUMN))}
        revisions = self.targets.read().withColumns(labels | target_override)
        is_revisable = is_municipal_network_target().eqNullSafe(True)
        revised = self.prevailing(
            union_all([targets.filter(is_revisable), with_network(revisions)])
        )
        return union_all([targets.filter(~is_revisable), revised])


class CorrectedLayer:
    """A merge-on-read view of silver with all corrections, plus the gold tables built from it.

    Each micro-batch transforms only its own events and stores them apart from the silver tables.
    ``read`` merges them in, so no silver table is rewritten and corrections survive a rebuild from
    new raw tables.
    """

    def __init__(self, raw: Source, lake: Lake, states_folder: str | None = None):
        self.raw = raw
        self.lake = lake
        self._states_folder = states_folder
        self._states = read_states(lake.spark, states_folder)
        self.students = _StudentCorrections(lake, self._states)
        self.results = _ResultCorrections(lake, self._states)
        self.targets = _TargetCorrections(lake)

    def refresh(self, consume_feed: Callable[[Consumer, str], object]) -> None:
        """Call ``consume_feed`` with each consumer and its feed name, then rebuild the gold tables.

        The feeds are independent of each other and are processed concurrently.
        """

        def run_consumer(consumer: Consumer) -> None:
            consumer.seed(self.raw)
            consume_feed(consumer, consumer.folder[-1])

        spark = self.lake.spark
        silver_views = Refinery(self.raw, self._states_folder)
        run_concurrently(
            spark,
            lambda: refresh_stale_tables(
                silver_views, self.lake.unsorted(), tables.SILVER_TABLES
            ),
            lambda: map_concurrently(
                spark, run_consumer, [self.students, self.results, self.targets]
            ),
        )
        build_gold(self.raw, self, self.lake)

    def read(self, table: Table) -> DataFrame:
        """Read a silver table with corrections applied, as if rebuilt from corrected raw data."""
        base_df = self.lake.read(table)
        readers = {
            tables.STUDENTS: lambda: self.students.table.applied_to(base_df),
            tables.MUNICIPAL_RESULTS: lambda: self.results.table.applied_to(base_df),
            tables.TARGETS: lambda: self.targets.applied_to(base_df),
            tables.TERRITORIES: self._territories,
            tables.INTEGRATION: self._integration,
            tables.QUARANTINE: lambda: quarantine(self._integration()),
        }
        return (
            conform_to_schema(readers[table](), table.schema)
            if table in readers
            else base_df
        )

    def _territories(self) -> DataFrame:
        return build_territory_dimension(
            self.read(tables.MUNICIPAL_RESULTS), self._states
        )

    def _integration(self) -> DataFrame:
        pivot_exprs = (
            F.max(F.when(F.col("ano_meta") == year, F.col(column))).alias(
                f"{prefix}_{year}"
            )
            for year in range(FIRST_TARGET_YEAR, FINAL_TARGET_YEAR + 1)
            for prefix, column in {
                "meta": TARGET_COLUMN,
                "nivel": LITERACY_LEVEL_COLUMN,
            }.items()
        )
        targets = self.read(tables.TARGETS).filter(is_municipal_network_target())
        wide_targets = targets.groupBy("id_municipio").agg(*pivot_exprs)
        return join_results_to_targets(
            self.read(tables.MUNICIPAL_RESULTS), wide_targets
        )
