"""Compare results with targets, recording the reason when no comparison is possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.domain import (
    BASE_YEAR,
    COMPARABLE,
    FIRST_TARGET_YEAR,
    MUNICIPALITY_WITHOUT_TARGET,
    QUARANTINE_REASONS,
    TARGET_UNPUBLISHED,
)
from cartilha.functions.codes import decode, first_match
from cartilha.functions.measures import value_in_year, percent
from cartilha.operators.frames import alias_columns
from cartilha.operators.joins import look_up
from cartilha.plans.silver.rates import filter_municipal_network
from cartilha.plans.silver.tables import INTEGRATION
from cartilha.plans.silver.targets import (
    LITERACY_LEVEL_COLUMN,
    TARGET_COLUMN,
    get_target_years,
)


def join_results_to_targets(
    results_df: DataFrame, current_targets_df: DataFrame
) -> DataFrame:
    """Join every municipal-network result, including duplicates, to its municipality's target.

    Targets are in wide format, one row per municipality, so a single join gives both the year's
    target and whether the municipality has any. The literacy level is added if the targets have it.
    """
    years = get_target_years(current_targets_df, prefix="meta_")
    target_columns = (
        F.coalesce(*(value_in_year(f"{prefix}_{year}", year) for year in years)).alias(
            name
        )
        for prefix, name in {
            "meta": TARGET_COLUMN,
            "nivel": LITERACY_LEVEL_COLUMN,
        }.items()
        if f"{prefix}_{years[0]}" in current_targets_df.columns
    )
    lookup_df = current_targets_df.withColumn("has_targets", F.lit(True))
    joined_df = look_up(
        filter_municipal_network(results_df), lookup_df, ["id_municipio"]
    )
    return with_target_attainment(
        joined_df.select(*results_df.columns, *target_columns, "has_targets")
    )


def with_target_attainment(
    joined_df: DataFrame, no_target_status: str = MUNICIPALITY_WITHOUT_TARGET
) -> DataFrame:
    """Add target gap, attainment flag and status to rows with a rate, target and ``has_targets``.

    The attainment flag is null when there is no target, so those rows do not count as failures.
    """
    target_gap = F.col("taxa_alfabetizacao") - F.col(TARGET_COLUMN)
    # Check the base year first: it has no target by design and must not be treated as missing data.
    status_conditions = {
        BASE_YEAR: F.col("ano") < FIRST_TARGET_YEAR,
        COMPARABLE: F.col(TARGET_COLUMN).isNotNull(),
        TARGET_UNPUBLISHED: F.col("has_targets"),
    }
    attainment_columns = {
        "distancia_meta": target_gap,
        "atingiu_meta": target_gap >= 0,
        "situacao_meta": first_match(status_conditions, otherwise=no_target_status),
    }
    return joined_df.withColumns(attainment_columns).drop("has_targets")


def needs_quarantine() -> Column:
    return F.col("situacao_meta").isin(*QUARANTINE_REASONS)


def with_quarantine_reason(integration_df: DataFrame) -> DataFrame:
    reason = decode("situacao_meta", QUARANTINE_REASONS)
    return integration_df.withColumns(
        {"motivo_quarentena": reason, "origem": F.lit(INTEGRATION.name)}
    )


def quarantine(integration_df: DataFrame) -> DataFrame:
    """Return a copy of the results that are missing an expected target, for review."""
    return with_quarantine_reason(integration_df.filter(needs_quarantine()))


def summarize_target_status(integration_df: DataFrame) -> DataFrame:
    """Count rows and municipalities per status, and the comparable rows that met their target."""
    met_target_count = F.when(
        F.col("situacao_meta") == COMPARABLE, F.count_if("atingiu_meta")
    )
    return integration_df.groupBy("situacao_meta").agg(
        *alias_columns(
            linhas=F.count("*"),
            municipios=F.count_distinct("id_municipio"),
            atingiram=met_target_count,
            percentual=F.round(percent(met_target_count, F.count("*")), 1),
        )
    )
