"""Data quality jobs that run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.plans.quality import diagnostics, plausibility
from cartilha.plans.quality.gate import GATE_INPUTS, run_gate
from cartilha.plans.quality.screening import screen_students
from cartilha.plans.quality.validation import validate_raw
from cartilha.plans.silver.build import refresh_stale_tables
from cartilha.plans.silver.refinery import Refinery
from cartilha.sources.lake import SILVER, Lake
from cartilha.sources.readers import FolderSource
from cartilha.sources.states import read_states


def bronze_expectations(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Validate three raw tables and save the findings as JSON, without failing the run."""
    lake = lake or Lake.scratch(spark)
    return validate_raw(FolderSource(spark, data_dir), lake.path("quality"))


def silver_quality_gate(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Check the stored silver tables against the eight gate rules and publish the report."""
    raw = FolderSource(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    refresh_stale_tables(Refinery(raw, data_dir), lake, GATE_INPUTS)
    silver = lake.folders(SILVER, GATE_INPUTS)
    return run_gate(raw, silver, lake.path("quality", "reports")).frame(spark)


def student_row_screening(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Split the raw students into approved and quarantined rows, and reconcile the row counts."""
    lake = lake or Lake.scratch(spark)
    raw = FolderSource(spark, data_dir)
    return screen_students(raw.table("alunos"), raw.table("municipios"), lake)


def orphan_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List municipality ids referenced by students or targets but missing from the results."""
    tables = FolderSource(spark, data_dir).tables(
        ["alunos", "metas_municipios", "municipios"]
    )
    results = tables.pop("municipios")
    return diagnostics.orphan_municipalities(tables, results)


def malformed_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipality ids that would fail a join or state lookup, with the reason."""
    tables = FolderSource(spark, data_dir).tables(
        ["alunos", "municipios", "metas_municipios"]
    )
    return diagnostics.malformed_identifiers(tables, read_states(spark, data_dir))


def duplicate_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate result and student keys, distinguishing exact duplicates from conflicts."""
    raw = FolderSource(spark, data_dir)
    return diagnostics.duplicate_key_groups(
        raw.table("municipios"), raw.table("alunos")
    )


def cut_score_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count literacy flags that are inconsistent with the score and cutoff, by year and state."""
    students = FolderSource(spark, data_dir).table("alunos")
    return diagnostics.cut_score_coherence(students, read_states(spark, data_dir))


def level_presence_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results whose level distribution is present, absent or incomplete, by year."""
    return diagnostics.level_presence_by_year(
        Refinery.of(spark, data_dir).results(located=False)
    )


def quarantine_share_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the years and states with an implausibly high quarantine rate."""
    rates = plausibility.compute_quarantine_rates(
        Refinery.of(spark, data_dir).integration(levels=False)
    )
    return plausibility.log_quarantine_alerts(rates)


def target_trajectory_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find targets that are out of range, below the previous one, or null mid-series."""
    return plausibility.find_target_trajectory_anomalies(
        Refinery.of(spark, data_dir).targets()
    )


def refining_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count network, territory and level values that fail to decode and become null in silver."""
    return plausibility.refining_losses(
        FolderSource(spark, data_dir), read_states(spark, data_dir)
    )
