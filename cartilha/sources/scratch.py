"""Materialize intermediate DataFrames to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from cartilha.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch root. A checkpoint directory must be set except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartilha-"))
        checkpoint_dir = sc.getCheckpointDir()
    return files.join(checkpoint_dir, "cartilha")


def new_scratch_folder(spark: SparkSession, label: str) -> files.ManagedFolder:
    return files.ManagedFolder(spark, get_scratch_root(spark), label)


def write_to_scratch(rows: DataFrame, *partition_by: str) -> str:
    """Write rows to a scratch folder that is deleted on application exit, and return its path."""
    folder = new_scratch_folder(rows.sparkSession, "intermediate")
    rows.write.partitionBy(*partition_by).parquet(folder.path)
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once, truncating its lineage and giving the planner its actual size."""
    return rows.sparkSession.read.schema(rows.schema).parquet(write_to_scratch(rows))


@contextmanager
def temporary(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame and delete its files when the block exits, for long-running jobs."""
    folder = new_scratch_folder(rows.sparkSession, "intermediate")
    try:
        rows.write.partitionBy(*partition_by).parquet(folder.path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.remove()


@contextmanager
def temporaries() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames for the duration of the block."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(temporary(rows))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each action ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
