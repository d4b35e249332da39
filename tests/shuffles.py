"""Measure the shuffle files a job leaves on disk in a local Spark session."""

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def measure_shuffle_bytes[T](
    spark: SparkSession, job: Callable[[], T]
) -> tuple[T, int]:
    """Run the job and return its result and the total bytes of new shuffle files still on disk."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    result = job()
    total_bytes = 0
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += path.stat().st_size
    return result, total_bytes
