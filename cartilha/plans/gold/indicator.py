"""Literacy rates and gaps to target by entity and year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.domain import (
    COUNTRY,
    ENTITY_WITHOUT_TARGET,
    MUNICIPAL_LEVEL,
    MUNICIPAL_NETWORK,
    NATIONAL_LEVEL,
    PUBLIC_NETWORK,
    STATE_LEVEL,
)
from cartilha.functions.codes import network_code
from cartilha.functions.measures import mean
from cartilha.operators.frames import alias_columns, union_all
from cartilha.plans.silver.integration import with_target_attainment
from cartilha.plans.silver.refinery import Refinery
from cartilha.plans.silver.targets import (
    NATIONAL_TARGET_LEVEL,
    TARGET_COLUMN,
    TARGET_LEVELS,
    conform_targets,
)

ENTITY_KEY = ["nivel_territorial", "entity_id"]


def build_municipal_indicator(results: DataFrame, targets: DataFrame) -> DataFrame:
    """Aggregate results by year, municipality and network, with level and target coverage flags."""
    network_key = ["id_municipio", "rede_codigo"]
    metrics = (
        results.dropna(subset=["ano", *network_key])
        .groupBy("ano", *network_key, "rede_nome", "sigla_uf", "regiao")
        .agg(
            *alias_columns(
                source_rows=F.count("*"),
                taxa_alfabetizacao=mean("taxa_alfabetizacao"),
                media_portugues=mean("media_portugues"),
                tem_distribuicao_nivel=F.bool_or("tem_distribuicao_nivel"),
            )
        )
    )
    target_coverage = (
        targets.filter(F.col("nivel_territorial") == MUNICIPAL_LEVEL)
        .select(*network_key, F.lit(True).alias("tem_registro_meta"))
        .distinct()
    )
    return metrics.join(target_coverage, network_key, "left").fillna(
        {"tem_registro_meta": False}
    )


def extract_national_results(raw_targets: DataFrame) -> DataFrame:
    """Extract the observed national rates, which the source publishes only in its targets table.

    Uses the raw table because the silver table keeps only the latest release.
    """
    return conform_targets(raw_targets, NATIONAL_TARGET_LEVEL).withColumn(
        "rede_codigo", network_code("rede")
    )


def compute_gaps_by_level(
    municipal_df: DataFrame,
    state_df: DataFrame,
    national_df: DataFrame,
    targets: DataFrame,
) -> DataFrame:
    """Compute the gap to each year's target at the municipal, state and national levels.

    The municipal level uses the municipal network; the other levels use the whole public network.
    """
    levels = [
        (MUNICIPAL_LEVEL, municipal_df, F.col("id_municipio"), MUNICIPAL_NETWORK),
        (STATE_LEVEL, state_df, F.col("sigla_uf"), PUBLIC_NETWORK),
        (NATIONAL_LEVEL, national_df, F.lit(COUNTRY), PUBLIC_NETWORK),
    ]
    result_cols = ["ano", "taxa_alfabetizacao", F.lit(True).alias("observed")]
    target_cols = [
        F.col("ano_meta").alias("ano"),
        TARGET_COLUMN,
        F.lit(True).alias("agreed"),
    ]
    dfs = []
    for level, results, entity_id, network in levels:
        key_cols = alias_columns(nivel_territorial=F.lit(level), entity_id=entity_id)
        matches_level = F.col("nivel_territorial") == level
        matches_network = F.col("rede_codigo") == network
        dfs.append(results.filter(matches_network).select(*key_cols, *result_cols))
        dfs.append(
            targets.filter(matches_level & matches_network).select(
                *key_cols, *target_cols
            )
        )

    rates_and_targets = (
        union_all(dfs)
        .dropna(subset=["entity_id", "ano"])
        .groupBy(*ENTITY_KEY, "ano")
        .agg(
            *alias_columns(
                taxa_alfabetizacao=mean("taxa_alfabetizacao"),
                meta_alfabetizacao=F.max(TARGET_COLUMN),
                observed=F.bool_or("observed"),
                has_targets=F.bool_or(F.bool_or("agreed")).over(
                    Window.partitionBy(*ENTITY_KEY)
                ),
            )
        )
    )
    return with_target_attainment(
        rates_and_targets.filter("observed").drop("observed"), ENTITY_WITHOUT_TARGET
    )


def compute_gaps_from_raw(silver: Refinery) -> DataFrame:
    """Run ``compute_gaps_by_level`` from raw tables, without a materialized silver layer."""
    silver.open(
        "municipios", "alfabetizacao", *(level.table for level in TARGET_LEVELS)
    )
    return compute_gaps_by_level(
        silver.results(located=False),
        silver.state_results(located=False),
        extract_national_results(silver.raw_table(NATIONAL_TARGET_LEVEL.table)),
        silver.targets(),
    )
