"""An append-only table that stores each event exactly once, deduplicating redeliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cartilha.functions.instants import utc_date
from cartilha.sources import files
from cartilha.sources.schemas import DATE


class EventLog:
    """Events partitioned by the UTC day or month of ``recebido_em``.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict streaming
    deduplication state. However, a duplicate is identical to the original, including
    ``recebido_em``, so both map to the same partition. The log therefore serves as its own state:
    each batch is deduplicated against the ids in its target partitions only. A replayed batch is
    handled like any other redelivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        identifier: str,
        daily: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.identifier = identifier
        self.daily = daily
        self.period = "landing_date" if daily else "landing_month"
        received_date = utc_date("recebido_em")
        self._period_of_event = (
            received_date if daily else F.trunc(received_date, "month")
        )
        files.make_folder(spark, path)

    def read(self, partitions: Sequence[str] = ("",)) -> DataFrame:
        """Read events and their partition column from the given partitions, or all by default."""
        schema = StructType([*self.columns, StructField(self.period, DATE)])
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(files.join(self.path, name) for name in partitions))

    def unseen(self, events: DataFrame) -> DataFrame:
        """Deduplicate the events and return those not yet in the log."""
        deduplicated_df = events.dropDuplicates([self.identifier])
        existing_partitions = set(files.names(self.spark, self.path))
        if not existing_partitions:
            return deduplicated_df
        id_col = F.col(self.identifier)
        period_col = self._period_of_event.cast("string")
        stats_df = events.agg(F.collect_set(period_col), F.min(id_col), F.max(id_col))
        periods, min_id, max_id = stats_df.first()
        partitions = sorted(
            existing_partitions & {f"{self.period}={value}" for value in periods}
        )
        if not partitions:
            return deduplicated_df
        # Filter by id range so Parquet statistics can skip files of much older events.
        existing_df = self.read(partitions).filter(id_col.between(min_id, max_id))
        return deduplicated_df.join(existing_df, self.identifier, "left_anti")

    def write(self, new_events: DataFrame) -> None:
        """Append events already deduplicated by ``unseen``."""
        df = new_events.select(
            *self.columns.names, self._period_of_event.alias(self.period)
        )
        files.create_append_writer(self._gathered(df)).partitionBy(self.period).parquet(
            self.path
        )

    def append(self, events: DataFrame) -> None:
        self.write(self.unseen(events))

    def _gathered(self, events: DataFrame) -> DataFrame:
        """Repartition events to limit files per partition while splitting skewed partitions."""
        if not self.daily:
            return events.hint("rebalance", self.period)
        # A backfill spans many small daily partitions that one task would otherwise write serially.
        num_partitions = self.spark.sparkContext.defaultParallelism
        return events.repartitionByRange(num_partitions, self.period, self.identifier)
