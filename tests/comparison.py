"""Helpers for comparing Spark results with DuckDB reference queries over the same files."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(file_pattern)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def to_arrow(df: DataFrame) -> pa.Table:
    """Convert a DataFrame to Arrow, with timezone-naive UTC timestamps to match the files."""
    table = df.toArrow()
    fields = (
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    )
    return table.cast(pa.schema(fields))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: pa.Table, *expected_tables: pa.Table) -> None:
    """Assert equal columns, types and rows in any row order. Cells may match any expected table."""
    for expected in expected_tables:
        assert actual.schema.names == expected.schema.names
        assert actual.schema.types == expected.schema.types
        assert actual.num_rows == expected.num_rows
    for row, *expected_rows in zip(*map(_sorted_rows, [actual, *expected_tables])):
        for value, *allowed in zip(row, *expected_rows):
            assert any(
                _values_match(value, x) for x in allowed
            ), f"{row} is not {expected_rows[0]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the query. Values within 1e-9 of a tie may round either way."""
    offsets = ("1e-9 + ", "-1e-9 + ") if "round(" in sql else ("",)
    variants = (
        run_sql(sql.replace("round(", f"round({offset}"), data_dir)
        for offset in offsets
    )
    assert_same_rows(to_arrow(df), *variants)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls first."""
    return sort_nulls_first(map(tuple, df.select(*columns or ["*"]).collect()))


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
