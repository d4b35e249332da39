"""The data lake: one root folder, with a subfolder and a catalog database for each layer."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartilha.operators.conform import conform_to_schema
from cartilha.operators.layout import repartition_for_write
from cartilha.session import map_concurrently, with_settings
from cartilha.sources import catalog, files
from cartilha.sources.readers import CatalogSource, FolderSource
from cartilha.sources.scratch import new_scratch_folder

log = logging.getLogger(__name__)

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"

# By default a task sorts all its rows by partition before writing. With this setting it keeps one
# writer open per partition instead, and sorts the remaining rows only once it reaches this limit.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


@dataclass(frozen=True)
class Table:
    """A table definition that determines its file layout, catalog entry and read schema."""

    layer: str
    folder: str
    description: str
    schema: StructType = field(compare=False)
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]


class TableReader(Protocol):
    """Interface for reading declared tables, whether stored or derived."""

    def read(self, table: Table) -> DataFrame: ...


def _overwrite(
    rows: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    sort_years: bool = True,
) -> None:
    # There are few enough years for one file per task and year; finer partitioning needs a shuffle.
    if set(partition_by) - {"ano"}:
        rows = repartition_for_write(rows, partition_by)
    elif partition_by and not sort_years:
        rows = with_settings(rows, UNSORTED_WRITE_SETTINGS)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)


@dataclass(frozen=True)
class Lake:
    """A data lake at ``root`` whose catalog databases are named ``<environment>_<layer>``."""

    spark: SparkSession
    root: str
    environment: str = "dev"
    sort_years: bool = True

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lake in the shared scratch folder, for runs with no output path."""
        folder = new_scratch_folder(spark, "lake")
        log.info("No lake was given; writing to %s", folder.path)
        return cls(spark, folder.path, environment=folder.name.replace("-", "_"))

    def unsorted(self) -> Self:
        """Return a copy that skips the per-task sort when writing year-partitioned tables.

        The files contain the same rows in a different order, so their sizes may differ slightly.
        """
        return replace(self, sort_years=False)

    def path(self, *parts: str) -> str:
        return files.join(self.root, *parts)

    def path_of(self, table: Table) -> str:
        return self.path(table.layer, table.folder)

    def database(self, layer: str) -> str:
        return f"{self.environment}_{layer}"

    def folders(self, layer: str, tables: Iterable[Table] = ()) -> FolderSource:
        """Return a source that reads a layer's tables directly from their files."""
        folders = {table.name: table.folder for table in tables}
        return FolderSource(self.spark, self.path(layer), folders)

    def catalog(self, layer: str) -> CatalogSource:
        """Return a source that reads a layer's tables through the catalog."""
        return CatalogSource(self.spark, self.database(layer))

    def holds(self, table: Table) -> bool:
        return files.is_write_complete(self.spark, self.path_of(table))

    def read(self, table: Table) -> DataFrame:
        df = self.spark.read.schema(table.schema).parquet(self.path_of(table))
        return df.select(*table.schema.names)

    def write(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table, even if ``rows`` is empty, and read it back."""
        rows = conform_to_schema(rows, table.schema)
        if table.sort_by:
            rows = rows.orderBy(*table.sort_by)
        _overwrite(rows, self.path_of(table), table.partition_by, self.sort_years)
        return self.read(table)

    def write_year(self, table: Table, rows: DataFrame, year: int) -> None:
        """Overwrite one year partition of a table, leaving other years unchanged.

        The year's entire folder is replaced. Dynamic partition overwrite would leave stale rows,
        for example those of a state that is no longer in the source.
        """
        partitions = files.names(self.spark, self.path_of(table))
        if table.partition_by[:1] != ("ano",) or not all(
            p.startswith("ano=") for p in partitions
        ):
            raise ValueError(f"{table.name} is not partitioned by year")
        year_df = (
            conform_to_schema(rows, table.schema)
            .filter(F.col("ano") == year)
            .drop("ano")
        )
        _overwrite(
            year_df,
            files.join(self.path_of(table), f"ano={year}"),
            table.partition_by[1:],
        )

    def save(self, rows: DataFrame, *parts: str) -> DataFrame:
        """Overwrite a folder with the DataFrame, keeping its own schema, and read it back."""
        _overwrite(rows, self.path(*parts))
        return self.spark.read.schema(rows.schema).parquet(self.path(*parts))

    def register(self, tables: Iterable[Table]) -> None:
        """Register stored tables in the catalog with their declared schemas."""
        tables = list(tables)
        for layer in {table.layer for table in tables}:
            catalog.create_database(self.spark, self.database(layer), self.path(layer))

        def register_table(table: Table) -> None:
            table_args = self.database(table.layer), table.name, self.path_of(table)
            catalog.register(
                self.spark,
                *table_args,
                table.schema,
                table.partition_by,
                table.description,
            )

        map_concurrently(self.spark, register_table, tables)
