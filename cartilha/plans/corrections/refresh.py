"""Incremental refresh of the target integration and quarantine tables from monthly corrections."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.events import EVENT_ORDER_COLUMNS, is_delete, is_valid_event
from cartilha.functions.instants import utc_date
from cartilha.plans.silver.facts import with_network
from cartilha.plans.silver.integration import (
    join_results_to_targets,
    needs_quarantine,
    quarantine,
    with_quarantine_reason,
)
from cartilha.plans.silver.refinery import Refinery
from cartilha.plans.silver.tables import INTEGRATION, QUARANTINE
from cartilha.session import run_concurrently
from cartilha.sources import files
from cartilha.sources.corrected import MergeOnReadTable
from cartilha.sources.lake import SILVER, Lake
from cartilha.sources.schemas import REFINED_RESULT_KEY, RESULT_KEY
from cartilha.sources.scratch import write_to_scratch
from cartilha.sources.states import with_territory

log = logging.getLogger(__name__)

INTEGRATION_COLUMNS = (*INTEGRATION.schema.names, "serie")


class IntegrationRefresh:
    """Keep the integration and quarantine tables equal to a full rebuild on corrected results.

    Only corrected results are rejoined to their targets. Merges are idempotent and a month is
    checkpointed only after both tables are updated, so an interrupted run can be resumed by
    rerunning it. Unlike corrections, new targets require a full rebuild in a new location.
    """

    def __init__(self, silver: Refinery, lake: Lake):
        self.spark = lake.spark
        self.refinery = silver
        root = lake.path(SILVER, "incremental")
        self.integration, self.quarantine = (
            MergeOnReadTable(
                self.spark, files.join(root, table.name), REFINED_RESULT_KEY
            )
            for table in (INTEGRATION, QUARANTINE)
        )
        self._records = files.join(root, "applied_months")

    def applied_months(self) -> dict[str, int]:
        """Return the distinct event count of each applied month as of its latest checkpoint."""
        return {record["month"]: record["events"] for record in self._history()}

    def catch_up(self, events: DataFrame) -> list[str]:
        """Apply each month of receipt that has new events, in order, and return those months.

        Distinct event IDs are counted to exclude redeliveries, but only for months whose row count
        has changed.
        """
        events_with_month = events.withColumn(
            "month", F.date_format(utc_date("recebido_em"), "yyyy-MM")
        )
        row_counts = dict(events_with_month.groupBy("month").count().collect())
        prev_row_counts = {
            record["month"]: record.get("deliveries") for record in self._history()
        }
        changed_months = [
            month
            for month in row_counts
            if prev_row_counts.get(month) != row_counts[month]
        ]
        by_month = events_with_month.filter(
            F.col("month").isin(changed_months)
        ).groupBy("month")
        event_counts = dict(by_month.agg(F.count_distinct("id_evento")).collect())
        applied_counts = self.applied_months()
        pending_months = [
            month
            for month in sorted(event_counts)
            if applied_counts.get(month) != event_counts[month]
        ]
        pending_events = events_with_month.filter(F.col("month").isin(pending_months))
        changes, _ = run_concurrently(
            self.spark, lambda: self._by_month(pending_events), self._seed
        )
        for month in sorted(event_counts):
            if month in pending_months:
                self._merge(changes.filter(F.col("month") == month))
                log.info(
                    "Applied the %d corrections received in %s",
                    event_counts[month],
                    month,
                )
            record = {
                "month": month,
                "events": event_counts[month],
                "deliveries": row_counts[month],
            }
            files.commit_json(
                self.spark, self._records, f"{files.utc_timestamp()}.json", record
            )
        return pending_months

    def _history(self) -> list[dict]:
        paths = (
            files.join(self._records, name)
            for name in files.names(self.spark, self._records)
        )
        return [files.read_json(self.spark, path) for path in paths]

    def _seed(self) -> None:
        if not self.quarantine.exists:
            self.integration.seed(
                self.refinery.integration().select(*INTEGRATION_COLUMNS)
            )
            self.quarantine.seed(quarantine(self.integration.original()))

    def _by_month(self, events: DataFrame) -> DataFrame:
        """Join valid events to targets and stage them by month to enable partition pruning."""
        valid_events = with_network(events.filter(is_valid_event(RESULT_KEY)))
        enriched_events = with_territory(valid_events, self.refinery.states)
        changes = join_results_to_targets(
            enriched_events, self.refinery.current_targets(levels=True)
        ).select(
            *INTEGRATION_COLUMNS,
            *EVENT_ORDER_COLUMNS,
            is_delete().alias("deleted"),
            "month",
        )
        return self.spark.read.schema(changes.schema).parquet(
            write_to_scratch(changes, "month")
        )

    def _merge(self, changes: DataFrame) -> None:
        # A corrected row that is not anomalous becomes a delete in the quarantine table.
        is_quarantine_delete = F.col("deleted") | ~needs_quarantine()
        quarantine_changes = with_quarantine_reason(changes).withColumn(
            "deleted", is_quarantine_delete
        )
        run_concurrently(
            self.spark,
            lambda: self.integration.merge(changes),
            lambda: self.quarantine.merge(quarantine_changes),
        )
