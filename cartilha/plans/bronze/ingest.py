"""Ingest source tables into the bronze layer."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.conversions import quoted
from cartilha.operators.frames import alias_columns, measure_each_table
from cartilha.session import map_concurrently
from cartilha.sources import files
from cartilha.sources.lake import BRONZE, Lake
from cartilha.sources.readers import Source
from cartilha.sources.schemas import RAW_TABLES

log = logging.getLogger(__name__)

# Maps the publisher's table names to bronze directory names where the two differ.
FOLDER_NAMES = {
    "uf": "alfabetizacao",
    "municipio": "municipios",
    "meta_alfabetizacao_brasil": "metas_brasil",
    "meta_alfabetizacao_uf": "metas_uf",
    "meta_alfabetizacao_municipio": "metas_municipios",
}


def read_for_reload(source: Source, name: str, destination: str) -> DataFrame:
    """Read a source table, failing if it is under ``destination``, which Spark would clear first."""
    df = source.table(name)
    if any(
        files.is_under(source.spark, path, destination)
        for path in files.list_input_files(df)[:1]
    ):
        raise ValueError(f"{destination} cannot be replaced while it is being read")
    return df


def ingest(
    source: Source,
    lake: Lake,
    tables: Iterable[str] = RAW_TABLES,
    folder_names: Mapping[str, str] = FOLDER_NAMES,
) -> dict[str, DataFrame]:
    """Overwrite each table's bronze snapshot and return the snapshots keyed by directory name.

    Nothing is filtered, cast or deduplicated: bronze must preserve the source data as delivered.
    """
    folders = {name: folder_names.get(name, name) for name in tables}
    if len(set(folders.values())) < len(folders):
        raise ValueError(f"Two tables would share a folder: {folders}")

    def ingest_table(name: str) -> DataFrame:
        df = read_for_reload(source, name, lake.path(BRONZE, folders[name]))
        saved_df = lake.save(df, BRONZE, folders[name])
        log.info(
            "%s: %d rows stored in %s/%s", name, saved_df.count(), BRONZE, folders[name]
        )
        return saved_df

    return {
        folders[name]: df
        for name, df in map_concurrently(lake.spark, ingest_table, folders).items()
    }


def summarize_snapshots(snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Return each snapshot's directory and its row, column and null cell counts."""

    def summarize_snapshot(name: str, df: DataFrame) -> DataFrame:
        null_count_sql = " + ".join(
            f"count(*) - count({quoted(column)})" for column in df.columns
        )
        return df.agg(
            *alias_columns(
                folder=F.lit(f"{BRONZE}/{name}"),
                row_count=F.count("*"),
                column_count=F.lit(len(df.columns)),
                null_cells=F.expr(null_count_sql),
            )
        )

    return measure_each_table(snapshots, summarize_snapshot)
