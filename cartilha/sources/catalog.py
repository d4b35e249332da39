"""Register Parquet folders as external tables, so catalog changes never modify the data."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cartilha.functions.conversions import quoted
from cartilha.sources import files

log = logging.getLogger(__name__)


def to_sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, path: str) -> None:
    location = to_sql_string_literal(files.qualify_path(spark, path))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location}")


def list_table_names(spark: SparkSession, database: str) -> list[str]:
    tables = spark.sql(f"SHOW TABLES IN {quoted(database)}").collect()
    return sorted(table.tableName for table in tables if not table.isTemporary)


def register(
    spark: SparkSession,
    database: str,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    description: str = "",
) -> None:
    """Register the folder as an external table, recreating the table if its metadata changed."""
    qualified_name = f"{quoted(database)}.{quoted(name)}"
    location = files.qualify_path(spark, path)
    column_order = [
        *(column for column in schema.names if column not in partition_by),
        *partition_by,
    ]
    dtypes = [
        (column, schema[column].dataType.simpleString()) for column in column_order
    ]

    if spark.catalog.tableExists(qualified_name):
        metadata = json.loads(
            spark.sql(f"DESCRIBE EXTENDED {qualified_name} AS JSON").first()[0]
        )
        if metadata["type"] != "EXTERNAL":
            raise ValueError(
                f"{qualified_name} is not an external table; replacing it could lose data"
            )
        actual = (
            metadata["location"],
            metadata.get("partition_columns", []),
            metadata.get("comment", ""),
        )
        expected = location, list(partition_by), description
        if actual != expected or spark.table(qualified_name).dtypes != dtypes:
            log.info("Updating the catalog entry %s", qualified_name)
            spark.sql(f"DROP TABLE {qualified_name}")

    columns_ddl = (
        StructType([schema[column] for column in column_order]).toNullable().toDDL()
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({columns_ddl}) "
        f"USING parquet {partition_clause} "
        f"LOCATION {to_sql_string_literal(location)} COMMENT {to_sql_string_literal(description)}"
    )
    if partition_by:
        spark.sql(f"REPAIR TABLE {qualified_name} SYNC PARTITIONS")
    spark.catalog.refreshTable(qualified_name)
