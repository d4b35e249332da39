"""Build and write the silver layer."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cartilha.functions.conversions import quoted
from cartilha.operators.frames import count_rows_by_table
from cartilha.plans.silver.integration import summarize_target_status, quarantine
from cartilha.plans.silver.refinery import Refinery
from cartilha.plans.silver.tables import (
    INTEGRATION,
    PARTITIONED_STUDENTS,
    QUARANTINE,
    SILVER_TABLES,
    STUDENTS,
)
from cartilha.session import map_concurrently, run_concurrently
from cartilha.sources import files
from cartilha.sources.lake import SILVER, Lake, Table
from cartilha.sources.schemas import ASSESSMENT_TABLES

log = logging.getLogger(__name__)


class BuildRowCounts(NamedTuple):
    """Row counts per table for a build's bronze inputs and silver outputs."""

    bronze: dict[str, int]
    silver: dict[str, int]


def write_refined_tables(views: Refinery, lake: Lake, tables: Sequence[Table]) -> None:
    """Write silver tables concurrently so the student table does not block the small ones.

    After each table is fully written, the fingerprints of its raw inputs are recorded as lineage.
    """
    derive_quarantine = INTEGRATION in tables and QUARANTINE in tables

    def write_table(table: Table, df: DataFrame | None = None) -> None:
        fingerprints = views.editions(table)
        written_df = lake.write(table, views.read(table) if df is None else df)
        files.write_json(lake.spark, _get_lineage_path(lake, table), fingerprints)
        if derive_quarantine and table == INTEGRATION:
            write_table(QUARANTINE, quarantine(written_df))

    map_concurrently(
        lake.spark,
        write_table,
        [table for table in tables if not derive_quarantine or table != QUARANTINE],
    )


def refresh_stale_tables(views: Refinery, lake: Lake, tables: Sequence[Table]) -> None:
    """Write any of ``tables`` that are missing, and rebuild every stale silver table.

    A table is stale if a raw input has changed since it was built. Without a refresh, the quality
    gate could pass on repaired raw data while the rejected rows remain in the silver layer.
    """

    def needs_refresh(table: Table) -> bool:
        if not lake.holds(table):
            return table in tables
        lineage_path = _get_lineage_path(lake, table)
        saved_fingerprints = files.exists(lake.spark, lineage_path) and files.read_json(
            lake.spark, lineage_path
        )
        return saved_fingerprints != views.editions(table)

    to_refresh = [
        table
        for table, is_stale in map_concurrently(
            lake.spark, needs_refresh, SILVER_TABLES
        ).items()
        if is_stale
    ]
    to_refresh = [
        _detect_student_partitioning(lake) if table == STUDENTS else table
        for table in to_refresh
    ]
    for table in to_refresh:
        log.info("Refining %s, which is missing or stale", table.name)
    write_refined_tables(views, lake, to_refresh)
    if lake.spark.catalog.databaseExists(quoted(lake.database(SILVER))):
        lake.register(to_refresh)


def build_silver(
    views: Refinery, lake: Lake, partition_students: bool = False
) -> BuildRowCounts:
    """Rebuild and register all eight silver tables, and log input and output row counts.

    Every table is fully overwritten, even when the quarantine is empty, so a rerun after an
    interruption or a repair leaves no data from the previous run.
    """
    student_table = PARTITIONED_STUDENTS if partition_students else STUDENTS
    tables = [student_table if table == STUDENTS else table for table in SILVER_TABLES]
    log.info("Building the refined layer of %s in %s", lake.environment, lake.root)
    write_refined_tables(views, lake, tables)

    input_counts, output_counts, status_summary, _ = run_concurrently(
        lake.spark,
        lambda: count_rows_by_table(
            {name: views.raw_table(name) for name in ASSESSMENT_TABLES}
        ),
        lambda: count_rows_by_table({table.name: lake.read(table) for table in tables}),
        lambda: summarize_target_status(lake.read(INTEGRATION)).collect(),
        lambda: lake.register(tables),
    )
    row_counts = BuildRowCounts(input_counts, output_counts)
    for layer, counts in row_counts._asdict().items():
        for name, count in counts.items():
            log.info("%s.%s: %d rows", layer, name, count)
    for row in sorted(status_summary):
        log.info(
            "%s: %d rows, %d municipalities",
            row.situacao_meta,
            row.linhas,
            row.municipios,
        )
        if row.atingiram is not None:
            log.info(
                "%d of %d met their target (%s%%)",
                row.atingiram,
                row.linhas,
                row.percentual,
            )
    return row_counts


def reload_students(views: Refinery, lake: Lake, year: int) -> None:
    """Overwrite one year partition of the student table and refresh its catalog entry."""
    table = _detect_student_partitioning(lake)
    lake.write_year(table, views.students(), year)
    lake.register([table])


def _get_lineage_path(lake: Lake, table: Table) -> str:
    return lake.path(SILVER, "_editions", f"{table.name}.json")


def _detect_student_partitioning(lake: Lake) -> Table:
    """Return the student table definition for the stored partitioning: year, or year and state."""
    table_path = lake.path_of(STUDENTS)
    year_paths = (
        files.join(table_path, name) for name in files.names(lake.spark, table_path)[:1]
    )
    child_names = (
        name for year_path in year_paths for name in files.names(lake.spark, year_path)
    )
    partitioned_by_state = any(name.startswith("sigla_uf=") for name in child_names)
    return PARTITIONED_STUDENTS if partitioned_by_state else STUDENTS
