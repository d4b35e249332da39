"""Base for streaming jobs: a file source, a checkpoint and a micro-batch handler."""

import math
from abc import ABC, abstractmethod
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartilha.sources import files
from cartilha.sources.lake import Lake
from cartilha.sources.readers import Source

FILES_PER_BATCH = 1000
BACKFILL_BATCHES = 3


class FileStreamSource(NamedTuple):
    """An input directory of Parquet event files and the maximum files per micro-batch."""

    folder: str
    files_per_batch: int = FILES_PER_BATCH


class Consumer(ABC):
    """A streaming job that incrementally applies an event feed to stored tables.

    Spark replays an interrupted micro-batch on restart, so ``process`` must be idempotent.
    """

    feed: ClassVar[StructType]
    folder: ClassVar[tuple[str, ...]]

    def __init__(self, lake: Lake):
        self.spark = lake.spark
        self.root = lake.path(*self.folder)
        self.checkpoint = lake.path("checkpoints", *self.folder)

    def path(self, name: str) -> str:
        return files.join(self.root, name)

    def seed(self, raw: Source) -> None:
        """Write the job's initial state if it does not already exist."""

    def prepare(self, events: DataFrame) -> DataFrame:
        """Apply stateless transformations to the streaming DataFrame."""
        return events

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of prepared events to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(
        self, source: FileStreamSource, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, using an available-now trigger unless ``interval`` is set."""
        reader = self.spark.readStream.schema(self.feed)
        events = reader.option("maxFilesPerTrigger", source.files_per_batch).parquet(
            source.folder
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.prepare(events).writeStream.option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).foreachBatch(self.process).start()

    def drain(self, source: FileStreamSource) -> DataFrame:
        """Process all available source files and return the job's output."""
        self.start(source).awaitTermination()
        return self.read()

    def backfill(self, archive_path: str, batches: int = BACKFILL_BATCHES) -> DataFrame:
        """Replay every event of an archived feed, unmodified, in several micro-batches.

        A file cannot span micro-batches, so an archive with too few files is split first.
        The split files are stored under the checkpoint, where a resumed run expects them.
        """
        events = self.spark.read.schema(self.feed).parquet(archive_path)
        split_root = files.join(self.checkpoint, "archive")
        num_files = len(events.inputFiles())
        if num_files >= max(batches, 2) and not files.exists(self.spark, split_root):
            return self.drain(
                FileStreamSource(archive_path, math.ceil(num_files / batches))
            )

        split_path = files.join(
            split_root, files.fingerprint_path(self.spark, archive_path)
        )
        if not files.is_write_complete(self.spark, split_path):
            writer = events.write.option(
                "maxRecordsPerFile", math.ceil(events.count() / batches)
            )
            writer.mode("overwrite").parquet(split_path)
        num_files = len(files.names(self.spark, split_path))
        return self.drain(
            FileStreamSource(
                files.join(split_root, "*"), math.ceil(num_files / batches)
            )
        )
