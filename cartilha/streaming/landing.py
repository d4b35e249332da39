"""Bronze ingestion and health monitoring for the result corrections feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.events import is_delete, is_valid_event
from cartilha.functions.instants import SECONDS_PER_DAY, seconds_between, utc_date
from cartilha.operators.frames import alias_columns
from cartilha.sources.bucketed import BucketedTable
from cartilha.sources.event_log import EventLog
from cartilha.sources.lake import BRONZE, Lake
from cartilha.sources.schemas import (
    DATE,
    DOUBLE,
    LONG,
    RESULT_EVENTS,
    RESULT_KEY,
    TEXT,
    TIMESTAMP,
    schema,
)
from cartilha.streaming.consumer import Consumer

LATE_AFTER_SECONDS = SECONDS_PER_DAY
COUNTER_COLUMNS = ("event_count", "upserts", "deletes", "unusable", "late_events")
DAILY_METRICS_SCHEMA = schema(
    event_date=DATE,
    origem=TEXT,
    **dict.fromkeys(COUNTER_COLUMNS, LONG),
    max_delay_seconds=DOUBLE,
)


class EventLanding(Consumer):
    """Lands deduplicated, unvalidated events by received date, apart from the batch snapshots."""

    feed = RESULT_EVENTS
    folder = (BRONZE, "streaming", "eventos_indicador")

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.landed = EventLog(
            self.spark, self.root, self.feed, "id_evento", daily=True
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.landed.append(batch)

    def read(self) -> DataFrame:
        return self.landed.read()


class FeedMonitor(Consumer):
    """Tracks volume, deletes, invalid events and lateness by publication date and origin."""

    feed = RESULT_EVENTS
    folder = ("quality", "feed_monitor")

    def __init__(self, lake: Lake):
        super().__init__(lake)
        dedup_schema = schema(id_evento=LONG, recebido_em=TIMESTAMP)
        self.counted = EventLog(
            self.spark, self.path("counted"), dedup_schema, "id_evento"
        )
        self.figures = BucketedTable(
            self.spark, self.path("daily"), ["event_date", "origem"]
        )
        self.figures.create(DAILY_METRICS_SCHEMA)

    def prepare(self, events: DataFrame) -> DataFrame:
        is_valid = is_valid_event(RESULT_KEY)
        delay = seconds_between("publicado_em", "recebido_em")
        counter_flags = {
            "event_count": F.lit(True),
            "upserts": is_valid & ~is_delete(),
            "deletes": is_valid & is_delete(),
            "unusable": ~is_valid,
            "late_events": delay > LATE_AFTER_SECONDS,
        }
        return events.select(
            *self.counted.columns.names,
            "origem",
            *alias_columns(
                event_date=utc_date("publicado_em"), max_delay_seconds=delay
            ),
            *(flag.cast("long").alias(name) for name, flag in counter_flags.items()),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_events = self.counted.unseen(batch)
        # Merge metrics first: if the job stops between writes, batch_id prevents double counting.
        self.figures.merge(new_events, self._add_up, batch_id)
        self.counted.write(new_events)

    def _add_up(self, metrics: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in COUNTER_COLUMNS)
        max_delay = F.max("max_delay_seconds").alias("max_delay_seconds")
        return metrics.groupBy(*self.figures.key).agg(*sums, max_delay)

    def read(self) -> DataFrame:
        return self.figures.read()
