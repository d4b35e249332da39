"""Table sources with a common interface, so jobs can read from folders or the catalog alike."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from cartilha.session import map_concurrently
from cartilha.sources import files

log = logging.getLogger(__name__)


class TableNotFound(LookupError):
    """Raised when a table is not found in any location."""


class Source(ABC):
    """Base class for reading tables by name, using their stored schemas."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Read the full table."""

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read multiple tables, listing their files concurrently."""
        return map_concurrently(self.spark, self.table, names)


class FolderSource(Source):
    """Parquet tables under one root, as ``<name>``, ``<name>.parquet`` or in the given folders."""

    def __init__(
        self, spark: SparkSession, root: str, folders: Mapping[str, str] | None = None
    ):
        super().__init__(spark)
        self.root = root
        self.folders = folders or {}

    def __str__(self) -> str:
        return f"folder {self.root}"

    def path(self, name: str) -> str:
        path = files.join(self.root, self.folders.get(name, name))
        return (
            f"{path}.parquet" if files.exists(self.spark, f"{path}.parquet") else path
        )

    def holds(self, name: str) -> bool:
        return files.has_parquet_files(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


class CatalogSource(Source):
    """Tables in a single catalog database."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark)
        self.database = database

    def __str__(self) -> str:
        return f"database {self.database}"

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")


class ConnectorSource(Source):
    """Tables from any Spark data source. ``{table}`` in option values expands to the table name."""

    def __init__(self, spark: SparkSession, connector: str, options: Mapping[str, str]):
        super().__init__(spark)
        self.connector = connector
        self.options = options

    def table(self, name: str) -> DataFrame:
        options = {
            key: value.replace("{table}", name) for key, value in self.options.items()
        }
        return self.spark.read.format(self.connector).options(**options).load()


class FallbackSource(Source):
    """A source that reads each table from the first labelled root with Parquet files for it.

    Schemas are merged across a table's files: columns are matched by name and are null where a
    file lacks them. Non-Parquet files are ignored.
    """

    def __init__(self, spark: SparkSession, roots: Mapping[str, str]):
        super().__init__(spark)
        self.locations = {
            label: FolderSource(spark, root) for label, root in roots.items()
        }

    def location_of(self, name: str) -> str:
        for label, source in self.locations.items():
            if source.holds(name):
                return label
        raise TableNotFound(
            f"{name} is in none of these locations: {', '.join(self.locations)}"
        )

    def table(self, name: str) -> DataFrame:
        primary = next(iter(self.locations))
        resolved = self.location_of(name)
        if resolved != primary:
            log.warning(
                "%s is not in the %s location; reading the %s one",
                name,
                primary,
                resolved,
            )
        reader = self.spark.read.options(mergeSchema=True, pathGlobFilter="*.parquet")
        return reader.parquet(self.locations[resolved].path(name))
