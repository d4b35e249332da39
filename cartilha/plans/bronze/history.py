"""Append-only load history for auditing what the source delivered and when."""

import logging
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from cartilha.errors import CheckFailed
from cartilha.operators.checksum import Fingerprint, compute_fingerprint
from cartilha.operators.frames import create_literal_df
from cartilha.session import map_concurrently, run_concurrently
from cartilha.sources import files
from cartilha.sources.lake import BRONZE, Lake
from cartilha.sources.schemas import BOOLEAN, INT, LONG, TEXT, schema

log = logging.getLogger(__name__)

AUDIT_SCHEMA = schema(
    load_number=INT,
    source_table=TEXT,
    row_count=LONG,
    column_count=INT,
    checksum=TEXT,
    changed=BOOLEAN,
)


@dataclass(frozen=True)
class Load:
    """A manifest entry. ``changed`` is None for the first load of a source table."""

    load_number: int
    loaded_at: str
    source_table: str
    folder: str
    row_count: int
    column_count: int
    checksum: str
    changed: bool | None


class LoadHistory:
    """Stores each load in its own directory and adds it to the manifest only once fully written."""

    def __init__(self, lake: Lake):
        self.spark = lake.spark
        self.root = lake.path(BRONZE, "history")
        self._manifest = files.join(self.root, "manifest")

    def loads(self) -> list[Load]:
        entries = files.names(self.spark, self._manifest)
        paths = (files.join(self._manifest, entry) for entry in entries)
        return [Load(**files.read_json(self.spark, path)) for path in paths]

    def read(self, load: Load) -> DataFrame:
        return self.spark.read.parquet(files.join(self.root, load.folder))

    def append(self, *extractions: tuple[str, DataFrame]) -> list[Load]:
        """Write ``(source_table, df)`` extractions and add them to the manifest in the given order."""
        write_results = run_concurrently(
            self.spark,
            *(partial(self._store, *extraction) for extraction in extractions),
        )
        return [
            self._record(name, *result)
            for (name, _), result in zip(extractions, write_results)
        ]

    def audit(self) -> DataFrame:
        """Verify and list all stored loads. Raises ``CheckFailed`` on a checksum mismatch."""
        fingerprints = map_concurrently(
            self.spark, lambda load: compute_fingerprint(self.read(load)), self.loads()
        )
        altered_dirs = [
            load.folder
            for load, actual in fingerprints.items()
            if actual.checksum != load.checksum
        ]
        if altered_dirs:
            raise CheckFailed(f"Stored loads were altered: {', '.join(altered_dirs)}")
        rows = (
            [getattr(load, column) for column in AUDIT_SCHEMA.names]
            for load in fingerprints
        )
        return create_literal_df(self.spark, rows, AUDIT_SCHEMA)

    def _store(self, source_table: str, df: DataFrame) -> tuple[str, Fingerprint]:
        folder = files.join(
            "loads", source_table, f"{files.utc_timestamp()}-{files.unique_name()}"
        )
        path = files.join(self.root, folder)
        df.write.parquet(path)
        return folder, compute_fingerprint(
            self.spark.read.schema(df.schema).parquet(path)
        )

    def _record(self, source_table: str, folder: str, fingerprint: Fingerprint) -> Load:
        previous_loads = self.loads()
        checksums = [
            load.checksum
            for load in previous_loads
            if load.source_table == source_table
        ]
        load = Load(
            load_number=len(previous_loads) + 1,
            loaded_at=datetime.now(UTC).isoformat(),
            source_table=source_table,
            folder=folder,
            changed=fingerprint.checksum != checksums[-1] if checksums else None,
            **fingerprint._asdict(),
        )
        files.commit_json(
            self.spark, self._manifest, f"{load.load_number:08d}.json", asdict(load)
        )
        log.info(
            "Load %d: %d rows of %s", load.load_number, load.row_count, source_table
        )
        return load
