"""Repartitioning for partitioned writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.joins import look_up
from cartilha.sources.scratch import materialize

# Prevents a large cluster from splitting a modest partition into many small files.
MIN_ROWS_PER_WRITER = 250_000


def repartition_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Cluster rows by output partition, allocating write tasks in proportion to row count.

    A rebalance hint alone also splits large partitions, but it uses compressed size and so misses
    partitions made up of duplicate rows.
    """
    counts = materialize(df.groupBy(*partition_cols).count())
    row_fraction = F.col("count") / counts.agg(F.sum("count")).scalar()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    target_writers = F.least(
        row_fraction * parallelism, F.col("count") / MIN_ROWS_PER_WRITER
    )
    writer_counts = counts.select(
        *partition_cols, F.ceil(target_writers).alias("_writers")
    )
    return (
        look_up(df, writer_counts, partition_cols, nulls_match=True)
        .withColumn("_writer", F.spark_partition_id() % F.col("_writers"))
        .hint("rebalance", *partition_cols, "_writer")
        .drop("_writers", "_writer")
    )
