"""Entry points that run the analyses directly on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.domain import FINAL_TARGET_YEAR, REPORT_YEAR
from cartilha.plans.analyses import (
    distribution,
    headline,
    indicator,
    near_cut,
    progress,
)
from cartilha.plans.analyses.dashboard import unpivot_panels, publish_dashboard
from cartilha.plans.analyses.export import (
    ANALYSED_TABLES,
    export_analyses,
    summarize_exports,
    measure_scan_volumes,
)
from cartilha.plans.gold.indicator import compute_gaps_from_raw
from cartilha.plans.silver.build import refresh_stale_tables
from cartilha.plans.silver.refinery import Refinery
from cartilha.sources.lake import Lake


def attainment_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the municipal networks that met their 2024 target in each region."""
    return headline.attainment_by_region(
        Refinery.of(spark, data_dir).integration_of(REPORT_YEAR)
    )


def score_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2024 distribution of valid students across the bands around the literacy cutoff."""
    return headline.score_band_distribution(
        Refinery.of(spark, data_dir).students(located=False)
    )


def farthest_from_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 30 municipal networks farthest below their 2024 target."""
    return headline.farthest_from_target(
        Refinery.of(spark, data_dir).integration_of(REPORT_YEAR)
    )


def quarantine_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quarantined results, municipalities and states for each reason."""
    return headline.quarantine_by_reason(
        Refinery.of(spark, data_dir).quarantine(levels=False)
    )


def state_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's mean municipal-network rate in 2023 and 2024."""
    return headline.state_rate_change(Refinery.of(spark, data_dir).results())


def named_query_export(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run the five headline analyses on the stored silver layer and export each to CSV."""
    lake = lake or Lake.scratch(spark)
    refresh_stale_tables(Refinery.of(spark, data_dir), lake, ANALYSED_TABLES)
    return summarize_exports(spark, export_analyses(spark, lake, lake.path("exports")))


def analysis_scan_volume(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Report the stored rows and bytes each headline analysis reads, as a measure of query cost."""
    lake = lake or Lake.scratch(spark)
    refresh_stale_tables(Refinery.of(spark, data_dir), lake, ANALYSED_TABLES)
    return measure_scan_volumes(lake)


def stagnant_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the municipalities whose rate did not increase in 2024, flagging those below target."""
    silver = Refinery.of(spark, data_dir)
    targets = silver.current_targets(REPORT_YEAR)
    return progress.stagnant_municipalities(silver.results(), targets)


def network_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rate changes from 2023 to 2024 by state and school network."""
    return progress.network_progress(Refinery.of(spark, data_dir).results())


def gap_ranking_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five municipal networks farthest below their 2024 target in each state."""
    silver = Refinery.of(spark, data_dir)
    targets = silver.current_targets(REPORT_YEAR)
    return progress.gap_ranking_by_state(silver.results(), targets)


def pace_to_final_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the annual gain each municipality needs for its 2030 target with its latest gain."""
    silver = Refinery.of(spark, data_dir)
    targets = silver.current_targets(FINAL_TARGET_YEAR)
    return progress.pace_to_final_target(silver.results(located=False), targets)


def verdicts_turned_by_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the municipalities whose 2024 attainment changed because their target was revised."""
    silver = Refinery.of(spark, data_dir)
    results = silver.results(located=False)
    targets = silver.raw_table("metas_municipios")
    return progress.verdicts_turned_by_revision(results, targets)


def dashboard_extracts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the management dashboard summaries and return them as a single metrics table."""
    lake = lake or Lake.scratch(spark)
    silver = Refinery.of(spark, data_dir)
    return unpivot_panels(
        publish_dashboard(silver, compute_gaps_from_raw(silver), lake)
    )


def indicator_from_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the public-network literacy indicator from student records at four geographic levels."""
    return indicator.indicator_from_students(Refinery.of(spark, data_dir).students())


def published_vs_recomputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published municipal-network rates with rates recomputed from student records."""
    silver = Refinery.of(spark, data_dir)
    results = silver.results(located=False)
    students = silver.students(located=False)
    return indicator.published_vs_recomputed(results, students)


def state_rate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile states' published public-network rates with rates recomputed from student records."""
    silver = Refinery.of(spark, data_dir)
    state_results = silver.state_results(located=False)
    return indicator.state_rate_reconciliation(state_results, silver.students())


def participation_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test participants, and non-participants by reason, per year, state and network."""
    silver = Refinery.of(spark, data_dir)
    return indicator.participation_by_network(silver.raw_table("alunos"), silver.states)


def near_cut_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students just below the literacy cutoff in each municipality."""
    return near_cut.near_cut_students(
        Refinery.of(spark, data_dir).students(located=False)
    )


def students_needed_for_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many more literate students each municipality needs to meet its 2024 target."""
    silver = Refinery.of(spark, data_dir)
    targets = silver.current_targets(REPORT_YEAR)
    return near_cut.students_needed_for_target(silver.students(located=False), targets)


def student_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count score band transitions for students enrolled in both 2023 and 2024."""
    return near_cut.student_band_transitions(
        Refinery.of(spark, data_dir).students(located=False)
    )


def level_distribution_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's 2024 distribution across the nine proficiency levels."""
    silver = Refinery.of(spark, data_dir)
    students = silver.students(located=False)
    return distribution.level_distribution_by_state(silver.results(), students)


def weighted_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact weighted percentiles of student scores at state and national level."""
    return distribution.weighted_score_percentiles(
        Refinery.of(spark, data_dir).students()
    )


def score_inequality_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose score variance by region, state, municipality, school and student."""
    return distribution.score_inequality_by_tier(
        Refinery.of(spark, data_dir).students()
    )
