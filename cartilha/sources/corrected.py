"""A large table that supports keyed upserts and deletes at a cost proportional to batch size."""

import logging
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartilha.functions.events import EVENT_ORDER_COLUMNS
from cartilha.operators.conform import conform_to_schema
from cartilha.operators.frames import union_all
from cartilha.operators.joins import look_up, anti_join_keys
from cartilha.operators.ordering import greatest_per_key
from cartilha.sources import files
from cartilha.sources.schemas import BOOLEAN, LONG, TIMESTAMP, schema
from cartilha.sources.scratch import temporaries

log = logging.getLogger(__name__)

CHANGE_METADATA_SCHEMA = schema(publicado_em=TIMESTAMP, id_evento=LONG, deleted=BOOLEAN)
VERSION_COLUMN = "version"
ORIGINAL = "original"
FOLDED = "folded"
PENDING = "pending"

# Versions written by this run, keyed by name. Only these are ever deleted.
_written: dict[str, files.ManagedFolder] = {}


class MergeOnReadTable:
    """A merge-on-read table stored as three folders of plain Parquet.

    ``original`` holds the base rows. Each batch only appends its latest change per key to
    ``pending``. Compaction writes a new version that moves those changes to ``folded``,
    deduplicated by key, and drops the base rows they supersede.

    Deletes are kept as tombstones so that an older, late-arriving upsert cannot restore the row.
    This also makes merges idempotent and order-independent. A change has the table's columns plus
    ``publicado_em``, ``id_evento`` and ``deleted``. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._commits = files.join(path, "commits")

    @property
    def exists(self) -> bool:
        return bool(files.names(self.spark, self._commits))

    def seed(self, rows: DataFrame) -> None:
        """Write the initial base rows, unless the table already exists."""
        if not self.exists:
            self._write_version(self._new_version(), rows)

    def original(self) -> DataFrame:
        """Return the base rows, excluding those removed by compaction."""
        return self._part(ORIGINAL).drop(*CHANGE_METADATA_SCHEMA.names)

    def decisions(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest change per key, optionally filtered to the materialized ``keys``."""
        changes = self._changes()
        if keys is not None:
            changes = look_up(changes, keys.select(*self.key), self.key, "left_semi")
        return (
            greatest_per_key(changes, self.key, EVENT_ORDER_COLUMNS)
            if self._has_pending()
            else changes
        )

    def read(self) -> DataFrame:
        """Return the current rows, each with its latest ``id_evento``, or null if never corrected.

        Right after a compaction this is a plain scan. The result is valid until the next one.
        """
        return union_all([self._untouched(), drop_tombstones(self.decisions())])

    def applied_to(self, rows: DataFrame) -> DataFrame:
        """Apply this table's corrections to rows stored elsewhere."""
        unchanged_df = anti_join_keys(rows, self._changes().select(*self.key))
        return union_all([unchanged_df, drop_tombstones(self.decisions())]).select(
            *rows.columns
        )

    def merge(self, changes: DataFrame) -> None:
        """Append a batch of changes. Safe to retry after a partial write."""
        value_columns = (name for name in self._columns.names if name not in self.key)
        null_if_deleted = {
            name: F.when(~F.col("deleted"), F.col(name)) for name in value_columns
        }
        latest_df = greatest_per_key(
            conform_to_schema(changes, self._stored), self.key, EVENT_ORDER_COLUMNS
        )
        files.create_append_writer(latest_df.withColumns(null_if_deleted)).parquet(
            self._folder(PENDING)
        )

    def compact(self, inspect: Callable[[DataFrame], None] | None = None) -> list[str]:
        """Compact pending changes and return the paths of any remaining superseded versions.

        The new version is committed only once fully written, so an interrupted compaction has no
        effect. Superseded versions from this run are deleted; those from earlier runs are only
        reported.

        ``inspect`` receives the rows ``read`` would return before compaction, reusing the work the
        compaction does to apply the changes. That DataFrame is valid only during the callback.
        """
        if self._has_pending():
            self._fold(inspect)
        elif inspect:
            inspect(self.read())
        current_version = self._commit()[VERSION_COLUMN]
        superseded_paths = []
        for name in files.names(self.spark, self.path):
            if name != current_version and name in _written:
                _written.pop(name).remove()
            elif name != current_version and name.startswith(VERSION_COLUMN):
                superseded_paths.append(files.join(self.path, name))
                log.info("%s is superseded and can be deleted", superseded_paths[-1])
        return superseded_paths

    @cached_property
    def _columns(self) -> StructType:
        return StructType.fromJson(self._commit()["schema"])

    @property
    def _stored(self) -> StructType:
        return StructType([*self._columns, *CHANGE_METADATA_SCHEMA])

    def _commit(self) -> dict:
        latest = files.names(self.spark, self._commits)[-1]
        return files.read_json(self.spark, files.join(self._commits, latest))

    def _folder(self, part: str) -> str:
        return files.join(self.path, self._commit()[VERSION_COLUMN], part)

    def _part(self, part: str) -> DataFrame:
        return self.spark.read.schema(self._stored).parquet(self._folder(part))

    def _changes(self) -> DataFrame:
        return self._part(FOLDED).union(self._part(PENDING))

    def _has_pending(self) -> bool:
        return files.has_parquet_files(self.spark, self._folder(PENDING))

    def _untouched(
        self, materialize: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        base_df = self.original()
        if not self._has_pending():
            return base_df
        return anti_join_keys(
            base_df, self._part(PENDING).select(*self.key), materialize
        )

    def _fold(self, inspect: Callable[[DataFrame], None] | None) -> None:
        version = self._new_version()
        compacted_path = files.join(version.path, FOLDED)
        self.decisions().write.parquet(compacted_path)
        with temporaries() as materialize:
            unchanged_df = self._untouched(materialize if inspect else None)
            if inspect:
                latest_df = self.spark.read.schema(self._stored).parquet(compacted_path)
                inspect(union_all([unchanged_df, drop_tombstones(latest_df)]))
            self._write_version(version, unchanged_df)

    def _new_version(self) -> files.ManagedFolder:
        version = files.ManagedFolder(self.spark, self.path, VERSION_COLUMN)
        _written[version.name] = version
        return version

    def _write_version(self, version: files.ManagedFolder, original: DataFrame) -> None:
        original.write.parquet(files.join(version.path, ORIGINAL))
        for part in (FOLDED, PENDING):
            files.make_folder(self.spark, files.join(version.path, part))
        commit_number = len(files.names(self.spark, self._commits)) + 1
        commit = {
            VERSION_COLUMN: version.name,
            "schema": original.schema.toNullable().jsonValue(),
        }
        files.commit_json(
            self.spark, self._commits, f"{commit_number:010d}.json", commit
        )


def drop_tombstones(changes: DataFrame) -> DataFrame:
    """Filter out tombstones and drop the ``publicado_em`` and ``deleted`` columns."""
    return changes.filter(~F.col("deleted")).drop("publicado_em", "deleted")
