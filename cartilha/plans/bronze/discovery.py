"""Register bronze directories as catalog tables, using the schemas of their files."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.errors import CheckFailed
from cartilha.operators.frames import inline_literal_rows, measure_each_table
from cartilha.session import map_concurrently
from cartilha.sources import catalog
from cartilha.sources.lake import BRONZE, Lake
from cartilha.sources.schemas import BOOLEAN, INT, RAW_TABLES, TEXT, schema

log = logging.getLogger(__name__)

ID_COLUMN = "id_municipio"
TABLES_WITH_ID_COLUMN = ("municipios", "alunos", "metas_municipios")
COLUMN_LISTING_SCHEMA = schema(
    column_name=TEXT, ordinal=INT, data_type=TEXT, id_is_text=BOOLEAN
)


def register_bronze_tables(
    lake: Lake, tables: Sequence[str] = RAW_TABLES
) -> dict[str, DataFrame]:
    """Register one table per listed directory and return the registered tables.

    A catalog entry whose directory is missing is logged but kept, since a reload may be in progress.
    Raises ``CheckFailed`` if the municipality ID is not a string: a numeric type would lose
    leading zeros, causing joins to silently drop municipalities.
    """
    spark = lake.spark
    database = lake.database(BRONZE)
    bronze_source = lake.folders(BRONZE)
    catalog.create_database(spark, database, lake.path(BRONZE))

    def register_table(name: str) -> DataFrame:
        catalog.register(
            spark,
            database,
            name,
            bronze_source.path(name),
            bronze_source.table(name).schema,
        )
        return lake.catalog(BRONZE).table(name)

    registered = map_concurrently(
        spark, register_table, filter(bronze_source.holds, tables)
    )
    for name in catalog.list_table_names(spark, database):
        if name not in registered and not bronze_source.holds(name):
            log.warning(
                "The folder of %s.%s is gone; its entry is kept", database, name
            )
    if len(registered) != len(tables):
        missing = ", ".join(name for name in tables if name not in registered)
        log.warning(
            "Registered %d of %d tables; absent: %s",
            len(registered),
            len(tables),
            missing,
        )

    invalid_tables = [
        name
        for name, df in registered.items()
        if name in TABLES_WITH_ID_COLUMN and dict(df.dtypes).get(ID_COLUMN) != "string"
    ]
    if invalid_tables:
        raise CheckFailed(f"{ID_COLUMN} is not text in {', '.join(invalid_tables)}")
    return registered


def list_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of each registered table, including the table's row count."""

    def describe_table(_: str, df: DataFrame) -> DataFrame:
        columns = [
            (name, ordinal, dtype, dtype == "string" if name == ID_COLUMN else None)
            for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
        ]
        count_df = df.agg(F.count("*").alias("table_rows"))
        metadata_df = count_df.select(
            inline_literal_rows(columns, COLUMN_LISTING_SCHEMA), "table_rows"
        )
        return metadata_df.select(
            "column_name", "ordinal", "data_type", "table_rows", "id_is_text"
        )

    return measure_each_table(tables, describe_table)
