"""Entry points that backfill each streaming job from a directory of archived feeds."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.plans.gold.build import read_features_with_attainment
from cartilha.sources.lake import Lake
from cartilha.sources.readers import FolderSource
from cartilha.streaming.consumer import Consumer
from cartilha.streaming.corrected_layer import CorrectedLayer
from cartilha.streaming.landing import EventLanding, FeedMonitor
from cartilha.streaming.live_rates import LiveRates
from cartilha.streaming.messages import MessageParsing, TargetRevisions
from cartilha.streaming.upserts import ResultUpserts, StudentUpserts
from cartilha.streaming.verdicts import AttainmentChanges


def _backfill(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None,
    job: type[Consumer],
    feed: str,
) -> DataFrame:
    raw = FolderSource(spark, data_dir)
    consumer = job(lake or Lake.scratch(spark))
    consumer.seed(raw)
    return consumer.backfill(raw.path(feed))


def stream_event_landing(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Land each result correction exactly once in a dedicated bronze directory."""
    return _backfill(spark, data_dir, lake, EventLanding, "eventos_indicador")


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute daily correction feed metrics: volume, deletes, invalid events and lateness."""
    return _backfill(spark, data_dir, lake, FeedMonitor, "eventos_indicador")


def stream_indicator_upserts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Apply corrections, new releases and deletes to the stored municipal results."""
    return _backfill(spark, data_dir, lake, ResultUpserts, "eventos_indicador")


def stream_verdict_changes(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """List the municipalities whose 2024 target attainment changed due to corrections."""
    return _backfill(spark, data_dir, lake, AttainmentChanges, "eventos_indicador")


def stream_student_upserts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Merge score updates, transfers, late inserts and deletes into the stored student table."""
    return _backfill(spark, data_dir, lake, StudentUpserts, "eventos_aluno")


def stream_live_municipal_rates(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Incrementally update each municipality's weighted literacy rate from student corrections."""
    return _backfill(spark, data_dir, lake, LiveRates, "eventos_aluno")


def stream_message_parsing(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Parse the raw target messages, quarantining invalid ones with a rejection reason."""
    return _backfill(spark, data_dir, lake, MessageParsing, "mensagens_metas")


def stream_target_revisions(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert revision messages into the long-format municipal targets table."""
    return _backfill(spark, data_dir, lake, TargetRevisions, "mensagens_metas")


def stream_gold_refresh(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Propagate all three correction feeds through the silver layer to the gold tables."""
    raw = FolderSource(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    CorrectedLayer(raw, lake, data_dir).refresh(
        lambda job, feed: job.backfill(raw.path(feed))
    )
    return read_features_with_attainment(lake)
