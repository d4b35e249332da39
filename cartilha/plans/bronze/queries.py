"""Bronze layer jobs that run on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.operators.conform import detect_schema_drift
from cartilha.plans.bronze import comparison
from cartilha.plans.bronze.discovery import register_bronze_tables, list_columns
from cartilha.plans.bronze.ingest import ingest, summarize_snapshots
from cartilha.sources.lake import BRONZE, Lake, Table
from cartilha.sources.readers import FolderSource
from cartilha.sources.schemas import RAW_MUNICIPAL_RESULTS
from cartilha.sources.states import read_states

PREVIEW_ROWS = 1000
CONFORMED_RESULTS = Table(
    BRONZE,
    "conformed/municipios",
    "An extraction of the municipal results, forced into the declared schema.",
    RAW_MUNICIPAL_RESULTS,
)


def _read_extractions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    source = FolderSource(spark, data_dir)
    return source.table("municipios"), source.table("municipios_reextracao")


def bronze_ingest(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest the seven source tables unchanged into bronze and summarize the snapshots."""
    lake = lake or Lake.scratch(spark)
    return summarize_snapshots(ingest(FolderSource(spark, data_dir), lake))


def bronze_catalog(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest the source tables, register them in the catalog and list their columns."""
    lake = lake or Lake.scratch(spark)
    ingest(FolderSource(spark, data_dir), lake)
    return list_columns(register_bronze_tables(lake))


def source_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of up to 1,000 rows of the source municipal results."""
    return FolderSource(spark, data_dir).table("municipios").limit(PREVIEW_ROWS)


def conform_drifted_extract(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write a drifted extract with the declared schema. Values that fail to cast become null."""
    lake = lake or Lake.scratch(spark)
    drifted_df = FolderSource(spark, data_dir).table("municipios_reextracao")
    return lake.write(CONFORMED_RESULTS, drifted_df)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in a new extract and how many values conforming it would lose."""
    old_df, new_df = _read_extractions(spark, data_dir)
    return detect_schema_drift(new_df, old_df.schema)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the results that were added, removed or changed between two extracts."""
    return comparison.diff_snapshots(*_read_extractions(spark, data_dir))


def volume_anomaly_alerts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish alerts for anomalous volumes by year and state in an otherwise successful load."""
    lake = lake or Lake.scratch(spark)
    states = read_states(spark, data_dir)
    volume_changes = comparison.compare_load_volumes(
        *_read_extractions(spark, data_dir), states
    )
    return comparison.publish_volume_alerts(volume_changes, lake)
