"""Entry points that run the models on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.domain import REPORT_YEAR
from cartilha.plans.gold.context import build_municipal_context, read_external_sources
from cartilha.plans.models import clusters, risk
from cartilha.plans.models.forecast import (
    build_context_features,
    forecast_rates,
    forecast_with_external_sources,
    publish_forecast,
)
from cartilha.plans.silver.refinery import Refinery
from cartilha.sources.lake import GOLD, Lake
from cartilha.sources.readers import FolderSource


def _load_fact_tables(silver: Refinery) -> tuple[DataFrame, DataFrame]:
    return silver.results(located=False), silver.students(located=False)


def municipal_rate_forecast(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Predict each municipality's 2024 rate from 2023 data and report the held-out error."""
    lake = lake or Lake.scratch(spark)
    forecast = forecast_rates(*_load_fact_tables(Refinery.of(spark, data_dir)))
    return publish_forecast(forecast, lake, "rate_forecast")


def enriched_rate_forecast(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Forecast the 2024 rates with and without the census and the socio-economic indicators."""
    lake = lake or Lake.scratch(spark)
    results, students = _load_fact_tables(Refinery.of(spark, data_dir))
    context = build_municipal_context(
        results, *read_external_sources(FolderSource(spark, data_dir))
    )
    forecast = forecast_with_external_sources(
        results, students, {"context": build_context_features(context)}
    )
    return publish_forecast(forecast, lake, "enriched_rate_forecast")


def target_miss_risk(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Save each municipality's risk of missing its 2024 target, predicted from 2023 data."""
    lake = lake or Lake.scratch(spark)
    silver = Refinery.of(spark, data_dir)
    scored_df = risk.target_miss_risk(
        *_load_fact_tables(silver), silver.current_targets(REPORT_YEAR)
    )
    return lake.save(scored_df, GOLD, "models", "target_miss_risk")


def resource_priority(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rank municipalities by 2025 target-miss risk times student count and save the ranking."""
    lake = lake or Lake.scratch(spark)
    silver = Refinery.of(spark, data_dir)
    targets = silver.current_targets(REPORT_YEAR, REPORT_YEAR + 1)
    ranked_df = risk.resource_priority(*_load_fact_tables(silver), targets)
    return lake.save(ranked_df, GOLD, "models", "resource_priority")


def vulnerability_clusters(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Group municipalities into four vulnerability clusters and save assignments and summaries."""
    lake = lake or Lake.scratch(spark)
    clustered_df = clusters.cluster_by_vulnerability(
        *_load_fact_tables(Refinery.of(spark, data_dir))
    )
    saved_df = lake.save(clustered_df, GOLD, "models", "vulnerability_clusters")
    lake.save(
        clusters.summarize_clusters(saved_df), GOLD, "models", "vulnerability_profiles"
    )
    return saved_df
