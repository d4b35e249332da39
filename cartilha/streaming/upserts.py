"""Streaming upserts of corrections into the result and student tables."""

from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cartilha.functions.events import is_delete, rejection_reason
from cartilha.operators.conform import conform_to_schema
from cartilha.session import run_concurrently
from cartilha.sources.corrected import MergeOnReadTable
from cartilha.sources.event_log import EventLog
from cartilha.sources.lake import SILVER, Lake
from cartilha.sources.readers import Source
from cartilha.sources.schemas import (
    CORRECTABLE_RESULTS,
    RAW_STUDENTS,
    RESULT_EVENTS,
    RESULT_KEY,
    STUDENT_EVENTS,
    STUDENT_KEY,
    TEXT,
)
from cartilha.streaming.consumer import Consumer

QUARANTINE_REASON_COLUMN = "motivo_quarentena"


class UpsertConsumer(Consumer):
    """Applies change events to a copy of a raw table and quarantines invalid events."""

    raw_table: ClassVar[str]
    columns: ClassVar[StructType]
    key: ClassVar[tuple[str, ...]]
    stored_key: ClassVar[tuple[str, ...]] = ()

    def __init__(self, lake: Lake):
        super().__init__(lake)
        quarantine_schema = StructType(
            [*self.feed, StructField(QUARANTINE_REASON_COLUMN, TEXT)]
        )
        self.table = MergeOnReadTable(
            self.spark, self.path("table"), self.stored_key or self.key
        )
        self.quarantine = EventLog(
            self.spark, self.path("quarentena"), quarantine_schema, "id_evento"
        )

    def seed(self, raw: Source) -> None:
        self.table.seed(conform_to_schema(raw.table(self.raw_table), self.columns))

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.withColumns(
            {
                "deleted": is_delete(),
                QUARANTINE_REASON_COLUMN: rejection_reason(self.key),
            }
        )

    def refine(self, events: DataFrame) -> DataFrame:
        """Add any columns the table requires to valid events. A no-op by default."""
        return events

    def process(self, batch: DataFrame, batch_id: int) -> None:
        changes = self.refine(batch.filter(F.isnull(QUARANTINE_REASON_COLUMN)))
        rejected = batch.dropna(subset=QUARANTINE_REASON_COLUMN)
        run_concurrently(
            self.spark,
            lambda: self.table.merge(changes),
            lambda: self.quarantine.append(rejected),
        )

    def read(self) -> DataFrame:
        return self.table.read()


class ResultUpserts(UpsertConsumer):
    """Applies corrections, new releases and deletes to the municipal results."""

    feed = RESULT_EVENTS
    folder = (SILVER, "streaming", "municipios")
    raw_table = "municipios"
    columns = CORRECTABLE_RESULTS
    key = RESULT_KEY


class StudentUpserts(UpsertConsumer):
    """Applies score updates, transfers, late inserts and deletes to the student table."""

    feed = STUDENT_EVENTS
    folder = (SILVER, "streaming", "alunos")
    raw_table = "alunos"
    columns = RAW_STUDENTS
    key = STUDENT_KEY
