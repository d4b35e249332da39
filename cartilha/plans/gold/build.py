"""Build and write the gold layer."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.domain import MUNICIPAL_LEVEL
from cartilha.operators.frames import alias_columns, measure_each_table
from cartilha.plans.gold.features import GRAIN, build_model_features
from cartilha.plans.gold.indicator import (
    compute_gaps_by_level,
    build_municipal_indicator,
    extract_national_results,
)
from cartilha.plans.gold.series import build_balanced_panel
from cartilha.plans.gold.tables import FEATURES, GAPS, GOLD_TABLES, INDICATOR, PANEL
from cartilha.plans.silver.tables import (
    MUNICIPAL_RESULTS,
    STATE_RESULTS,
    STUDENTS,
    TARGETS,
)
from cartilha.plans.silver.targets import NATIONAL_TARGET_LEVEL
from cartilha.session import map_concurrently
from cartilha.sources.lake import Lake, Table, TableReader
from cartilha.sources.readers import Source

log = logging.getLogger(__name__)

REFINED_INPUTS = (STUDENTS, MUNICIPAL_RESULTS, STATE_RESULTS, TARGETS)


def build_gold(
    raw_source: Source, silver_reader: TableReader, lake: Lake
) -> dict[str, int]:
    """Overwrite and register the four gold tables and return their row counts.

    No quality gate is applied. ``raw_source`` is used only for the observed national rates, which
    are not in any silver table.
    """
    students, results, state_results, targets = map(silver_reader.read, REFINED_INPUTS)
    national_results = extract_national_results(
        raw_source.table(NATIONAL_TARGET_LEVEL.table)
    )
    builders = {
        FEATURES: lambda: build_model_features(results, students, targets),
        GAPS: lambda: compute_gaps_by_level(
            results, state_results, national_results, targets
        ),
        INDICATOR: lambda: build_municipal_indicator(results, targets),
        PANEL: lambda: build_balanced_panel(results),
    }

    def write_table(table: Table) -> int:
        row_count = lake.write(table, builders[table]()).count()
        log.info("%s.%s: %d rows", table.layer, table.name, row_count)
        return row_count

    row_counts = map_concurrently(lake.spark, write_table, builders)
    lake.register(GOLD_TABLES)
    return {table.name: row_counts[table] for table in GOLD_TABLES}


def summarize_gold_tables(lake: Lake) -> DataFrame:
    """Return the row count, municipality count and year range of each stored gold table."""

    def summarize_table(table_name: str, df: DataFrame) -> DataFrame:
        municipal_entity_id = F.when(
            F.col("nivel_territorial") == MUNICIPAL_LEVEL, F.col("entity_id")
        )
        municipality_id = (
            municipal_entity_id if table_name == GAPS.name else F.col("id_municipio")
        )
        return df.agg(
            *alias_columns(
                row_count=F.count("*"),
                municipalities=F.count_distinct(municipality_id),
                first_year=F.min("ano"),
                last_year=F.max("ano"),
            )
        )

    return measure_each_table(
        {table.name: lake.read(table) for table in GOLD_TABLES}, summarize_table
    )


def read_features_with_attainment(lake: Lake) -> DataFrame:
    """Read the model features and left join each year's target and attainment status."""
    attainment = (
        lake.read(GAPS)
        .filter(F.col("nivel_territorial") == MUNICIPAL_LEVEL)
        .withColumnRenamed("entity_id", "id_municipio")
        .select(*GRAIN, "meta_alfabetizacao", "atingiu_meta", "situacao_meta")
    )
    return lake.read(FEATURES).join(attainment, GRAIN, "left")
