"""SparkSession configuration and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8


def session_builder(app_name: str = "cartilha") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def with_settings(df: DataFrame, settings: dict[str, str]) -> DataFrame:
    """Rebind the DataFrame to a cloned session so ``settings`` do not affect concurrent jobs."""
    spark = df.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), settings
    )
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(cloned_session._jsparkSession, df._jdf.logicalPlan()),
        cloned_session,
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    The jobs inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Any], Any], items: Iterable
) -> dict:
    """Run ``job`` on each item concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(job, item) for item in items)))
    )
