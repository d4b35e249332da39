"""Helpers for creating, unioning and counting DataFrames."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cartilha.functions.conversions import quoted


def inline_literal_rows(rows: Iterable[Sequence], schema: StructType) -> Column:
    """Return a generator column for ``select`` that yields a small set of literal rows."""
    records_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    return F.inline(
        F.from_json(F.lit(records_json), ArrayType(schema), {"mode": "FAILFAST"})
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan.

    Unlike ``createDataFrame``, this needs no Python workers.
    """
    return spark.range(0, 1, numPartitions=1).select(inline_literal_rows(rows, schema))


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column for ``select`` that explodes each row into one row per record."""
    return F.inline(
        F.array(*(F.struct(*alias_columns(**record)) for record in records))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and record each row's occurrence count in ``_copies``."""
    return df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("_copies"))


def measure_each_table(
    tables: Mapping[str, DataFrame], metrics_fn: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``metrics_fn`` to each table and union the results with a ``table_name`` column."""
    return union_all(
        metrics_fn(name, df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def count_rows_by_table(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each table using a single query."""
    row_counts = dict(
        measure_each_table(tables, lambda _, df: df.groupBy().count()).collect()
    )
    return {name: row_counts[name] for name in tables}
