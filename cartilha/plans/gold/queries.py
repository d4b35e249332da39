"""Gold layer jobs that run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.plans.gold import tables
from cartilha.plans.gold.build import REFINED_INPUTS, build_gold, summarize_gold_tables
from cartilha.plans.gold.context import build_municipal_context, read_external_sources
from cartilha.plans.gold.features import build_model_features
from cartilha.plans.gold.indicator import (
    compute_gaps_from_raw,
    build_municipal_indicator,
)
from cartilha.plans.gold.series import build_balanced_panel, compute_state_dispersion
from cartilha.plans.silver.build import refresh_stale_tables
from cartilha.plans.silver.refinery import Refinery
from cartilha.plans.silver.targets import MUNICIPAL_TARGET_LEVEL
from cartilha.sources.lake import Lake
from cartilha.sources.readers import FolderSource


def gold_build(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the four gold tables from the materialized silver layer and summarize each."""
    source = FolderSource(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    refresh_stale_tables(Refinery(source, data_dir), lake, REFINED_INPUTS)
    build_gold(source, lake, lake)
    return summarize_gold_tables(lake)


def gold_municipal_indicator(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write one literacy rate per municipality, year and network, with coverage flags."""
    lake = lake or Lake.scratch(spark)
    silver = Refinery.of(spark, data_dir)
    indicator = build_municipal_indicator(
        silver.results(), silver.targets([MUNICIPAL_TARGET_LEVEL])
    )
    return lake.write(tables.INDICATOR, indicator)


def gold_gap_by_level(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the gap to each year's target at the municipal, state and national levels."""
    lake = lake or Lake.scratch(spark)
    return lake.write(tables.GAPS, compute_gaps_from_raw(Refinery.of(spark, data_dir)))


def gold_balanced_panel(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the municipal rates as a balanced panel with a row for every municipality and year."""
    lake = lake or Lake.scratch(spark)
    panel = build_balanced_panel(Refinery.of(spark, data_dir).results())
    return lake.write(tables.PANEL, panel)


def gold_features(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write one row of model features per municipality and year."""
    lake = lake or Lake.scratch(spark)
    silver = Refinery.of(spark, data_dir)
    targets = silver.targets([MUNICIPAL_TARGET_LEVEL])
    features = build_model_features(
        silver.results(), silver.students(located=False), targets
    )
    return lake.write(tables.FEATURES, features)


def gold_municipal_context(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write census and socioeconomic indicators by municipality and year, as known at year end."""
    lake = lake or Lake.scratch(spark)
    results = Refinery.of(spark, data_dir).results(located=False)
    external_dfs = read_external_sources(FolderSource(spark, data_dir))
    return lake.write(tables.CONTEXT, build_municipal_context(results, *external_dfs))


def gold_state_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dispersion of municipal rates within each state and its year-over-year change."""
    return compute_state_dispersion(Refinery.of(spark, data_dir).results())
