"""Shared column expressions and helpers for applying operator decisions to the original rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.operators.duplicates import replicate_rows
from cartilha.operators.frames import alias_columns
from cartilha.operators.joins import look_up
from cartilha.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
NUM_FOLDS = 5
ROW_KEY = ["doc_id", "fingerprint"]


def long_column(name: str = "doc_id") -> Column:
    return F.col(name).cast("long").alias(name)


def text_column(name: str = "text") -> Column:
    """Return a string column with invalid UTF-8 replaced, so that Python can decode it."""
    return F.make_valid_utf8(F.col(name).cast("string")).alias(name)


def in_fold(fold: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold of ``NUM_FOLDS``. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def fingerprint(*columns: str) -> Column:
    """Hash the given columns to distinguish documents with duplicate or null IDs."""
    parts = (
        part
        for name in columns
        for part in (F.isnull(name), F.col(name).cast("string"))
    )
    return F.xxhash64(*parts).alias("fingerprint")


def apply_decisions(
    docs: DataFrame,
    decisions_df: DataFrame,
    repeat_count: Column,
    *fingerprint_columns: str
) -> DataFrame:
    """Repeat each row of ``docs`` ``repeat_count`` times, keeping all columns. Zero drops the row.

    ``decisions_df`` has one row per row of ``docs``, with its ``doc_id`` and the ``fingerprint``
    of its ``fingerprint_columns``. Rows with the same key are treated as interchangeable. Only
    decisions that change a key's row count are joined.
    """
    aggregations = alias_columns(
        copies=F.count("*"), times=F.sum(repeat_count.cast("long"))
    )
    changes_df = materialize(
        decisions_df.groupBy(*ROW_KEY).agg(*aggregations).filter("times != copies")
    )
    keyed_df = docs.select(
        long_column(), fingerprint(*fingerprint_columns), F.struct("*").alias("row")
    )

    is_divisible = F.col("times") % F.col("copies") == 0
    repeats_per_row = (
        F.when(F.isnull("times"), 1)
        .when(is_divisible, F.expr("times div copies"))
        .otherwise(0)
    )
    result_df = look_up(keyed_df, changes_df, ROW_KEY, nulls_match=True).select(
        "row", F.explode(F.array_repeat(F.lit(0), repeats_per_row.cast("int")))
    )
    result_df = result_df.select("row")
    uneven_df = changes_df.filter(~is_divisible)
    if not uneven_df.isEmpty():
        duplicates_df = look_up(keyed_df, uneven_df, ROW_KEY, "inner", nulls_match=True)
        deduplicated_df = duplicates_df.groupBy(*ROW_KEY, "times").agg(
            F.min_by("row", F.to_json("row")).alias("row")
        )
        result_df = result_df.union(
            replicate_rows(deduplicated_df, "times").select("row")
        )
    return result_df.select("row.*")
