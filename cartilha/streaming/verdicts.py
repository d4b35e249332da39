"""Track municipalities whose target attainment changed due to corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.domain import REPORT_YEAR
from cartilha.functions.events import EVENT_ORDER_COLUMNS, is_delete, is_valid_event
from cartilha.operators.conform import conform_to_schema
from cartilha.operators.frames import alias_columns
from cartilha.plans.corrections.history import (
    RATE_COLUMN,
    get_batch_rates,
    is_relevant_to_target,
)
from cartilha.plans.silver.refinery import Refinery
from cartilha.plans.silver.targets import MUNICIPAL_TARGET_LEVEL, get_targets_for_year
from cartilha.sources.bucketed import BucketedTable
from cartilha.sources.lake import GOLD, Lake
from cartilha.sources.readers import Source
from cartilha.sources.schemas import (
    CORRECTABLE_RESULTS,
    DOUBLE,
    LONG,
    RESULT_EVENTS,
    RESULT_KEY,
    TEXT,
    TIMESTAMP,
    schema,
)
from cartilha.streaming.consumer import Consumer

TARGET_COLUMN = f"meta_{REPORT_YEAR}"
ATTAINMENT_STATE_SCHEMA = schema(
    id_municipio=TEXT,
    target=DOUBLE,
    rate_before=DOUBLE,
    decision=schema(publicado_em=TIMESTAMP, id_evento=LONG, rate_after=DOUBLE),
)


def _get_attainment_changes(state_df: DataFrame) -> DataFrame:
    target = F.col("target")
    before = F.col("rate_before")
    after = F.col("decision.rate_after")
    attainment_changed = ~(before >= target).eqNullSafe(after >= target)
    return state_df.filter(F.col("decision").isNotNull() & attainment_changed).select(
        "id_municipio",
        "decision.id_evento",
        target.alias(TARGET_COLUMN),
        before,
        *alias_columns(
            rate_after=after, met_before=before >= target, met_after=after >= target
        ),
    )


class AttainmentChanges(Consumer):
    """Maintains a table of municipalities whose target attainment changed due to corrections.

    Each micro-batch recomputes the affected buckets, so a reverted change is removed.
    """

    feed = RESULT_EVENTS
    folder = (GOLD, "streaming", "mudancas_de_veredito")

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.standings = BucketedTable(
            self.spark, self.path("standings"), ["id_municipio"]
        )
        self.changes = BucketedTable(self.spark, self.path("changes"), ["id_municipio"])

    def seed(self, raw: Source) -> None:
        if self.changes.exists:
            return
        silver_views = Refinery(raw)
        results = conform_to_schema(raw.table("municipios"), CORRECTABLE_RESULTS)
        rates = get_batch_rates(results.filter(is_relevant_to_target(REPORT_YEAR)))
        baseline = (
            get_targets_for_year(silver_views.current_targets(REPORT_YEAR), REPORT_YEAR)
            .join(rates, "id_municipio", "left")
            .withColumnsRenamed({TARGET_COLUMN: "target", RATE_COLUMN: "rate_before"})
        )
        estimated_rows = silver_views.raw_table(MUNICIPAL_TARGET_LEVEL.table).count()
        self.standings.create(
            ATTAINMENT_STATE_SCHEMA,
            estimated_rows,
            conform_to_schema(baseline, ATTAINMENT_STATE_SCHEMA),
        )
        self.changes.create(
            _get_attainment_changes(self.standings.read()).schema, estimated_rows
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        rate_after = F.when(~is_delete(), F.col(RATE_COLUMN)).alias("rate_after")
        relevant_events = events.filter(
            is_valid_event(RESULT_KEY) & is_relevant_to_target(REPORT_YEAR)
        )
        return relevant_events.select(
            "id_municipio", F.struct(*EVENT_ORDER_COLUMNS, rate_after).alias("arrived")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        latest_events = batch.groupBy("id_municipio").agg(
            F.max("arrived").alias("arrived")
        )

        def merge_latest_events(state_df: DataFrame) -> DataFrame:
            merged = state_df.join(latest_events, "id_municipio", "left")
            return merged.withColumn(
                "decision", F.greatest("decision", "arrived")
            ).drop("arrived")

        buckets = self.standings.buckets_of(latest_events)
        self.standings.update(buckets, merge_latest_events)
        self.changes.update(
            buckets, lambda _: _get_attainment_changes(self.standings.read(buckets))
        )

    def read(self) -> DataFrame:
        return self.changes.read()
