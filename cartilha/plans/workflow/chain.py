"""Run the catalog, silver, quality and gold steps in order.

Steps exchange data only through persisted tables, and each overwrites its previous output. Any step
can therefore run on its own, and an interrupted pipeline is safe to rerun.
"""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cartilha.errors import CheckFailed
from cartilha.operators.frames import create_literal_df
from cartilha.plans.bronze.discovery import register_bronze_tables
from cartilha.plans.gold.build import build_gold
from cartilha.plans.quality.gate import Coverage, GateClosed, run_gate
from cartilha.plans.silver.build import build_silver
from cartilha.plans.silver.refinery import Refinery
from cartilha.sources import files
from cartilha.sources.lake import BRONZE, SILVER, Lake
from cartilha.sources.schemas import INT, TEXT, schema

log = logging.getLogger(__name__)

SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
SKIPPED = "SKIPPED"
STEP_STATUS_SCHEMA = schema(
    step_number=INT,
    step_name=TEXT,
    status=TEXT,
    tables_published=INT,
    failed_rules=TEXT,
)

Published = dict[str, int | None]


@dataclass(frozen=True)
class StepRecord:
    """The outcome of a step. ``tables`` maps each published table to its row count, if counted."""

    name: str
    status: str
    tables: Published = field(default_factory=dict)
    failed_rules: list[str] = field(default_factory=list)
    error: str | None = None


@dataclass(frozen=True)
class Workflow:
    lake: Lake
    states_folder: str | None = None
    coverage: Coverage = Coverage()
    partition_students: bool = False

    def catalog(self) -> Published:
        return dict.fromkeys(register_bronze_tables(self.lake))

    def silver(self) -> Published:
        views = Refinery(self.lake.catalog(BRONZE), self.states_folder)
        return build_silver(views, self.lake.unsorted(), self.partition_students).silver

    def quality(self) -> Published:
        bronze_source = self.lake.catalog(BRONZE)
        silver_source = self.lake.catalog(SILVER)
        run_gate(
            bronze_source,
            silver_source,
            self.lake.path("quality", "reports"),
            self.coverage,
        ).enforce()
        return {}

    def gold(self) -> Published:
        return build_gold(self.lake.catalog(BRONZE), self.lake, self.lake)

    def run(self) -> list[StepRecord]:
        """Run the steps until one fails, and record each under ``workflow/<run timestamp>``.

        A data quality failure is an expected outcome and is returned in the step records. Any other
        error is recorded in the same way and then re-raised.
        """
        run_dir = self.lake.path("workflow", files.utc_timestamp())
        records: list[StepRecord] = []
        failure: Exception | None = None
        for step_number, step in enumerate(
            [self.catalog, self.silver, self.quality, self.gold], 1
        ):
            record = StepRecord(step.__name__, SKIPPED)
            start_time = time.monotonic()
            if failure is None:
                record, failure = _run_step(step)
            elapsed_seconds = round(time.monotonic() - start_time, 1)
            path = files.join(run_dir, f"{step_number}-{record.name}.json")
            files.write_json(
                self.lake.spark, path, asdict(record) | {"seconds": elapsed_seconds}
            )
            log.info(
                "Step %d, %s: %s after %.1f s",
                step_number,
                record.name,
                record.status,
                elapsed_seconds,
            )
            records.append(record)
        if failure is not None and not isinstance(failure, CheckFailed):
            raise failure
        return records


def _run_step(step: Callable[[], Published]) -> tuple[StepRecord, Exception | None]:
    try:
        return StepRecord(step.__name__, SUCCEEDED, step()), None
    except Exception as error:
        failed_rules = error.rules if isinstance(error, GateClosed) else []
        return (
            StepRecord(
                step.__name__, FAILED, failed_rules=failed_rules, error=str(error)
            ),
            error,
        )


def build_status_df(spark: SparkSession, records: Sequence[StepRecord]) -> DataFrame:
    rows = (
        (
            step_number,
            step.name,
            step.status,
            len(step.tables),
            ",".join(step.failed_rules) or None,
        )
        for step_number, step in enumerate(records, start=1)
    )
    return create_literal_df(spark, rows, STEP_STATUS_SCHEMA)
