"""Batch correction jobs that run on a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartilha.domain import REPORT_YEAR
from cartilha.functions.instants import utc_date
from cartilha.plans.corrections import history
from cartilha.plans.corrections.compaction import merge_and_compact
from cartilha.plans.corrections.refresh import IntegrationRefresh
from cartilha.plans.silver.refinery import Refinery
from cartilha.sources.lake import SILVER, Lake
from cartilha.sources.readers import FolderSource
from cartilha.sources.schemas import RESULT_EVENTS, STUDENT_EVENTS
from cartilha.streaming.upserts import StudentUpserts

# Each year's results are corrected from March to September of the following year.
AUDIT_DAYS = tuple(date(REPORT_YEAR + 1, month, 1) for month in range(3, 11))
MID_SEASON = date(REPORT_YEAR + 1, 6, 1)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    path = FolderSource(spark, data_dir).path("eventos_indicador")
    return spark.read.schema(RESULT_EVENTS).parquet(path)


def incremental_integration_refresh(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Incrementally refresh the integration and quarantine tables, one month at a time."""
    lake = lake or Lake.scratch(spark)
    refresh = IntegrationRefresh(Refinery.of(spark, data_dir), lake)
    refresh.catch_up(_read_events(spark, data_dir))
    attainment_cols = [
        "taxa_alfabetizacao",
        "meta_alfabetizacao",
        "atingiu_meta",
        "situacao_meta",
    ]
    return refresh.integration.read().select(
        "ano", "id_municipio", "serie", *attainment_cols
    )


def correction_compaction(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert student corrections, compact the table and return metrics for each step.

    Corrections are applied in two batches: those received before mid-season, then the full feed.
    """
    source = FolderSource(spark, data_dir)
    upserts = StudentUpserts(lake or Lake.scratch(spark))
    upserts.seed(source)
    events = spark.read.schema(STUDENT_EVENTS).parquet(source.path("eventos_aluno"))
    return merge_and_compact(
        upserts, [events.filter(utc_date("recebido_em") < MID_SEASON), events]
    )


def indicator_version_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write every version of each municipal result with its validity period (SCD Type 2)."""
    lake = lake or Lake.scratch(spark)
    results = FolderSource(spark, data_dir).table("municipios")
    versions = history.build_version_history(results, _read_events(spark, data_dir))
    return lake.save(versions, SILVER, "historico", "indicador_municipio")


def attainment_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce 2024 target attainment as of the first of each month, March to October 2025."""
    silver = Refinery.of(spark, data_dir)
    results = silver.raw_table("municipios")
    targets = silver.current_targets(REPORT_YEAR)
    return history.compute_attainment_as_of(
        results, _read_events(spark, data_dir), targets, AUDIT_DAYS
    )
