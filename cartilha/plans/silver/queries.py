"""Silver-layer jobs that run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import REPORT_YEAR
from cartilha.operators.frames import create_literal_df, alias_columns
from cartilha.plans.silver import tables
from cartilha.plans.silver.build import build_silver
from cartilha.plans.silver.facts import count_network_usage
from cartilha.plans.silver.integration import summarize_target_status
from cartilha.plans.silver.refinery import Refinery
from cartilha.sources.lake import Lake, Table
from cartilha.sources.schemas import LONG, TEXT, schema


def _stored(
    spark: SparkSession, data_dir: str, lake: Lake | None, table: Table
) -> DataFrame:
    lake = lake or Lake.scratch(spark)
    return lake.write(table, Refinery.of(spark, data_dir).read(table))


def silver_build(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild the silver layer and return the row count of every input and output table."""
    lake = lake or Lake.scratch(spark)
    row_counts = build_silver(Refinery.of(spark, data_dir), lake)
    layer_counts = row_counts._asdict().items()
    rows = [
        (layer, name, count)
        for layer, counts in layer_counts
        for name, count in counts.items()
    ]
    return create_literal_df(
        spark, rows, schema(layer=TEXT, table_name=TEXT, row_count=LONG)
    )


def silver_student_fact(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write all students with network, territory, validity flags and distance from the cutoff."""
    return _stored(spark, data_dir, lake, tables.STUDENTS)


def silver_municipal_indicator(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the published municipal results with network name, state and region."""
    return _stored(spark, data_dir, lake, tables.MUNICIPAL_RESULTS)


def silver_state_indicator(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the published state results with network name and region."""
    return _stored(spark, data_dir, lake, tables.STATE_RESULTS)


def silver_target_fact(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the latest-vintage targets for all territorial levels as one long-format table."""
    return _stored(spark, data_dir, lake, tables.TARGETS)


def silver_target_vs_result(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write each municipal-network result with its target, or the reason it has none."""
    return _stored(spark, data_dir, lake, tables.INTEGRATION)


def silver_quarantine(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the municipal results that are missing an expected target, with the reason."""
    return _stored(spark, data_dir, lake, tables.QUARANTINE)


def silver_dim_territory(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the municipality dimension, derived from the ids in the published results."""
    return _stored(spark, data_dir, lake, tables.TERRITORIES)


def silver_dim_network(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the network dimension and count fact rows per code, including unknown codes."""
    lake = lake or Lake.scratch(spark)
    views = Refinery.of(spark, data_dir)
    networks_df = lake.write(tables.NETWORKS, views.networks())
    fact_dfs = {
        "student_rows": views.students(located=False),
        "municipal_rows": views.results(located=False),
        "state_rows": views.state_results(located=False),
    }
    return count_network_usage(networks_df, fact_dfs)


def silver_partitioned_students(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write students by year and state, reload the latest year, and count rows per partition."""
    lake = lake or Lake.scratch(spark)
    students_df = Refinery.of(spark, data_dir).students()
    lake.write(tables.PARTITIONED_STUDENTS, students_df)
    lake.write_year(tables.PARTITIONED_STUDENTS, students_df, REPORT_YEAR)
    return (
        lake.read(tables.PARTITIONED_STUDENTS)
        .groupBy(*tables.PARTITIONED_STUDENTS.partition_by)
        .agg(
            *alias_columns(
                row_count=F.count("*"), valid_rows=F.count_if("aluno_valido")
            )
        )
    )


def silver_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize results by target status and count those that met their target."""
    return summarize_target_status(
        Refinery.of(spark, data_dir).integration(located=False, levels=False)
    )
