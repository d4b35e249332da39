"""Duplicate key detection and duplicate row numbering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.frames import deduplicate_with_counts
from cartilha.operators.joins import look_up
from cartilha.sources.scratch import materialize

COPIES_PER_TASK = 100_000


def flag_duplicate_keys(
    rows: DataFrame, key: Sequence[str], flag_column: str, keys: DataFrame | None = None
) -> DataFrame:
    """Add ``flag_column``: true for duplicate keys and null otherwise. Null keys compare equal.

    Only the key columns are shuffled for counting; pass ``keys`` if it is a cheaper source of the
    same keys. Duplicate keys are usually few enough to broadcast, which avoids shuffling the rows.
    A window would send all rows of a hot key to one task.
    """
    counts = materialize(
        (rows if keys is None else keys).groupBy(*key).count().filter("count > 1")
    )
    duplicate_keys = counts.select(*key, F.lit(True).alias(flag_column))
    return look_up(rows, duplicate_keys, key, nulls_match=True, counts=counts)


def number_duplicates(rows: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index that distinguishes identical rows.

    The result depends only on the data, not on file layout or partitioning.
    """
    return replicate_rows(deduplicate_with_counts(rows), "_copies").drop("_copies")


def replicate_rows(rows: DataFrame, copies: str) -> DataFrame:
    """Repeat each row by the count in column ``copies``, adding a zero-based ``copy`` index.

    Rows with large counts are split into chunks and repartitioned to expand them in parallel.
    """
    count, start = F.col(copies), F.col("copy")
    unchunked = rows.filter(count.between(1, COPIES_PER_TASK)).withColumn(
        "copy", F.lit(0).cast("long")
    )
    chunk_starts = F.sequence(F.lit(0), count - 1, F.lit(COPIES_PER_TASK))
    chunks = rows.filter(count > COPIES_PER_TASK).withColumn(
        "copy", F.explode(chunk_starts)
    )
    # Set the partition count explicitly: chunks are small when shuffled but large once exploded.
    repartitioned = chunks.repartition(
        rows.sparkSession.sparkContext.defaultParallelism
    )
    copy_indices = F.sequence(start, F.least(start + COPIES_PER_TASK, count) - 1)
    return unchunked.union(repartitioned).withColumn("copy", F.explode(copy_indices))
