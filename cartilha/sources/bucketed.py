"""A hash-bucketed Parquet table that supports keyed updates by rewriting only affected buckets."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartilha.operators.conform import conform_to_schema
from cartilha.operators.frames import create_literal_df, union_all
from cartilha.operators.layout import repartition_for_write
from cartilha.sources import files
from cartilha.sources.scratch import temporary

ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 16_384


class _Commit(NamedTuple):
    number: int
    batch_id: int | None
    schema: dict
    folders: list[str | None]


class BucketedTable:
    """A copy-on-write table partitioned into buckets by a hash of its key.

    An update writes new folders for the affected buckets, then a small commit file that maps each
    bucket to its current folder. Readers see the previous snapshot until that file appears, so a
    failure at any point neither loses nor duplicates rows. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._commits = files.join(path, "commits")
        self._written: list[files.ManagedFolder] = []
        self._commit: _Commit | None = None
        if commits := files.names(spark, self._commits):
            self._commit = _Commit(
                **files.read_json(spark, files.join(self._commits, commits[-1]))
            )

    @property
    def exists(self) -> bool:
        return self._commit is not None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._commit.schema)

    def create(
        self, schema: StructType, size: int = 0, rows: DataFrame | None = None
    ) -> None:
        """Create the table if it does not exist, with enough buckets for about ``size`` rows."""
        if not self.exists:
            count = min(size // ROWS_PER_BUCKET + 1, MAX_BUCKETS)
            folders = (
                [None] * count
                if rows is None
                else self._write(rows, count, skewed=True)
            )
            self._publish(_Commit(1, None, schema.toNullable().jsonValue(), folders))

    def buckets_of(self, keys: DataFrame) -> list[int]:
        count = len(self._commit.folders)
        if count == 1:
            return [0]
        return [
            bucket
            for (bucket,) in keys.select(self._bucket(count)).distinct().collect()
        ]

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the given buckets, or all by default. The result stays valid for one more update."""
        folders = self._commit.folders
        schema = self.schema
        bucket_ids = range(len(folders)) if buckets is None else buckets
        paths = [
            files.join(self.path, folders[n], f"bucket={n}")
            for n in bucket_ids
            if folders[n]
        ]
        if not paths:
            return create_literal_df(self.spark, [], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite affected buckets with ``merge_fn`` applied to their rows plus ``changes``.

        The changes are computed only once, even though they are also used to find those buckets.
        """
        changes = conform_to_schema(changes, self.schema)
        is_multi_bucket = len(self._commit.folders) > 1
        with (
            temporary(changes) if is_multi_bucket else nullcontext(changes)
        ) as changes_df:
            buckets = self.buckets_of(changes_df)
            self.update(
                buckets, lambda df: merge_fn(union_all([df, changes_df])), batch_id
            )

    def update(
        self,
        buckets: Sequence[int],
        transform: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite the buckets with ``transform``, whose output must stay within those buckets.

        Pass ``batch_id`` for a non-idempotent update so that a replay of the batch is skipped.
        """
        last = self._commit
        if not buckets or (batch_id is not None and batch_id == last.batch_id):
            return
        written = self._write(transform(self.read(buckets)), len(last.folders))
        affected = set(buckets)
        folders = [
            written[n] if n in affected else old for n, old in enumerate(last.folders)
        ]
        self._publish(_Commit(last.number + 1, batch_id, last.schema, folders))

        in_use = {*last.folders, *folders}
        for folder in [folder for folder in self._written if folder.name not in in_use]:
            folder.remove()
            self._written.remove(folder)

    def _bucket(self, count: int) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(count))

    def _write(
        self, rows: DataFrame, count: int, skewed: bool = False
    ) -> list[str | None]:
        """Write rows to a new folder and return its name per bucket, or None for empty buckets."""
        folder = files.ManagedFolder(self.spark, self.path, "rows")
        df = rows.withColumn("bucket", self._bucket(count))
        if count > 1:
            df = (
                repartition_for_write(df, ["bucket"])
                if skewed
                else df.hint("rebalance", "bucket")
            )
        df.write.partitionBy("bucket").parquet(folder.path)
        self._written.append(folder)
        partitions = set(files.names(self.spark, folder.path))
        return [
            folder.name if f"bucket={n}" in partitions else None for n in range(count)
        ]

    def _publish(self, commit: _Commit) -> None:
        files.commit_json(
            self.spark, self._commits, f"{commit.number:010d}.json", commit._asdict()
        )
        self._commit = commit
