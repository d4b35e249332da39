"""Generic table profiling: sizes, null counts, key uniqueness and value distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.conversions import quoted
from cartilha.functions.measures import percent, total
from cartilha.operators.frames import (
    deduplicate_with_counts,
    explode_records,
    alias_columns,
    measure_each_table,
    union_all,
)
from cartilha.sources.readers import FolderSource

Tables = Mapping[str, DataFrame]

# Below this size, opening a file costs about as much as reading it.
SMALL_FILE_BYTES = 4 * 1024 * 1024


def table_inventory(tables: Tables, entity_columns: Mapping[str, str]) -> DataFrame:
    """Count the rows, columns, exact duplicates and distinct entities in each table."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        entity_col = entity_columns.get(table_name)
        return deduplicate_with_counts(df).agg(
            *alias_columns(
                row_count=total("_copies"),
                column_count=F.lit(len(df.columns)),
                duplicate_rows=total("_copies") - F.count("*"),
                distinct_entities=(
                    F.count_distinct(entity_col)
                    if entity_col
                    else F.lit(None).cast("long")
                ),
            )
        )

    return measure_each_table(tables, profile_table)


def storage_footprint(source: FolderSource, table_names: Sequence[str]) -> DataFrame:
    """Count the files, bytes and rows of each stored table to gauge storage and scan costs.

    Files are listed directly, since deriving them from rows would miss empty files, which are the
    most wasteful.
    """

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        reader = source.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        file_sizes = reader.load(source.path(table_name)).select("length")
        return union_all([file_sizes, df.groupBy().count()]).agg(
            *alias_columns(
                file_count=F.count("length"),
                small_files=F.count_if(F.col("length") < SMALL_FILE_BYTES),
                stored_bytes=total("length"),
                row_count=total("count"),
                bytes_per_row=F.try_divide(F.sum("length"), F.sum("count")),
            )
        )

    return measure_each_table(source.tables(table_names), profile_table)


def null_profile(tables: Tables) -> DataFrame:
    """Count the nulls in every column, scanning each table once."""

    def profile_table(_: str, df: DataFrame) -> DataFrame:
        null_counts_sql = ", ".join(
            f"count(*) - count({quoted(column)})" for column in df.columns
        )
        nulls_by_column = F.map_from_arrays(
            F.lit(df.columns), F.expr(f"array({null_counts_sql})")
        )
        null_counts = F.explode(nulls_by_column).alias("column_name", "null_count")
        return df.agg(F.count("*").alias("row_count"), null_counts)

    return measure_each_table(tables, profile_table).select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        percent("null_count", "row_count").alias("null_pct"),
    )


def check_candidate_keys(
    tables: Tables, keys: Mapping[str, Sequence[Sequence[str]]]
) -> DataFrame:
    """Check whether each candidate key is unique in its table. Nulls compare as equal."""

    def check_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
        duplicate_count = total("_copies") - F.count("*")
        return deduplicate_with_counts(df.select(*key)).agg(
            *alias_columns(
                key_columns=F.lit(",".join(key)),
                row_count=total("_copies"),
                distinct_keys=F.count("*"),
                surplus_rows=duplicate_count,
                is_unique=duplicate_count == 0,
            )
        )

    return measure_each_table(
        tables, lambda name, df: union_all(check_key(df, key) for key in keys[name])
    )


def value_counts(tables: Tables, columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Count rows by table, coded column and non-null value, scanning each table once.

    Code combinations have low cardinality, so rows are pre-aggregated before unpivoting.
    """

    def unpivot_codes(table_name: str, df: DataFrame) -> DataFrame:
        records = (
            {"column_name": F.lit(column), "code_value": F.col(column).cast("string")}
            for column in columns[table_name]
        )
        return deduplicate_with_counts(df.select(*columns[table_name])).select(
            explode_records(records), "_copies"
        )

    return (
        measure_each_table(tables, unpivot_codes)
        .dropna(subset="code_value")
        .groupBy("table_name", "column_name", "code_value")
        .agg(F.sum("_copies").alias("row_count"))
    )


def code_value_profile(
    tables: Tables, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each observed code with its count and percentage of the column's non-null values."""
    counts = value_counts(tables, columns)
    join_keys = ["table_name", "column_name"]
    # Safe to broadcast: one row per profiled column, regardless of its cardinality.
    totals = F.broadcast(
        counts.groupBy(*join_keys).agg(F.sum("row_count").alias("filled"))
    )
    share_pct = percent("row_count", "filled").alias("share_pct")
    return counts.join(totals, join_keys, "left").select(*counts.columns, share_pct)
