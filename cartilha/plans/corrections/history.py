"""Version history and point-in-time queries for reproducing previously published results."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.domain import ASSESSED_GRADE, MUNICIPAL_NETWORK, REPORT_YEAR
from cartilha.functions.events import EVENT_ORDER_COLUMNS, is_delete, is_valid_event
from cartilha.functions.instants import utc_date
from cartilha.functions.measures import mean, percent
from cartilha.operators.frames import explode_records, union_all
from cartilha.operators.ordering import add_running_totals
from cartilha.plans.silver.targets import get_targets_for_year
from cartilha.sources.schemas import RESULT_KEY

RATE_COLUMN = "taxa_alfabetizacao"


def is_relevant_to_target(year: int) -> Column:
    """Match the raw results and events that determine municipal target attainment in ``year``."""
    return (
        (F.col("ano") == year)
        & (F.col("serie") == ASSESSED_GRADE)
        & (F.col("rede") == MUNICIPAL_NETWORK)
    )


def get_batch_rates(raw_results: DataFrame) -> DataFrame:
    """Return the mean rate per key before any corrections, dropping rows with null key columns."""
    return (
        raw_results.dropna(subset=RESULT_KEY)
        .groupBy(*RESULT_KEY)
        .agg(mean(RATE_COLUMN).alias(RATE_COLUMN))
    )


def _build_timeline(raw_results: DataFrame, events: DataFrame) -> DataFrame:
    """Union batch rates with valid events. Batch rates have null timestamps, so they sort first."""
    changes = events.filter(is_valid_event(RESULT_KEY)).select(
        *RESULT_KEY,
        *EVENT_ORDER_COLUMNS,
        "recebido_em",
        RATE_COLUMN,
        is_delete().alias("deleted"),
    )
    return union_all(
        [changes, get_batch_rates(raw_results).withColumn("deleted", F.lit(False))]
    )


def build_version_history(raw_results: DataFrame, events: DataFrame) -> DataFrame:
    """Return every version of each result with its validity period (SCD Type 2).

    A delete closes the current version without opening a new one. Versions of a skewed key are
    numbered in chunks to avoid processing all of its events in a single task.
    """
    versioned_df = add_running_totals(
        _build_timeline(raw_results, events).drop("recebido_em").distinct(),
        group=RESULT_KEY,
        order=EVENT_ORDER_COLUMNS,
        totals={"versions": (~F.col("deleted")).cast("int")},
        following={"valid_to": "publicado_em"},
    )
    return versioned_df.filter(~F.col("deleted")).select(
        *RESULT_KEY,
        F.col("versions").cast("int").alias("version_number"),
        "id_evento",
        RATE_COLUMN,
        F.col("publicado_em").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def compute_attainment_as_of(
    raw_results: DataFrame,
    events: DataFrame,
    targets: DataFrame,
    as_of_dates: Sequence[date],
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Compute target attainment as of each date, using only corrections received before it.

    A single aggregation selects each municipality's latest record for all dates.
    """
    is_relevant = is_relevant_to_target(year)

    def get_latest_record(as_of: date) -> Column:
        is_known = F.col("recebido_em").isNull() | (utc_date("recebido_em") < as_of)
        return F.max(
            F.when(is_known, F.struct(*EVENT_ORDER_COLUMNS, "deleted", RATE_COLUMN))
        )

    def build_metrics(index: int, as_of: date) -> dict[str, Column]:
        latest = F.col("by_day")[index]
        is_active = ~latest["deleted"]
        meets_target = latest[RATE_COLUMN] >= F.col(f"meta_{year}")
        comparable_count = F.count_if(is_active)
        met_count = F.count_if(is_active & meets_target)
        return {
            "as_of": F.lit(as_of),
            "comparaveis": comparable_count,
            "atingiram": met_count,
            "percentual": F.coalesce(percent(met_count, comparable_count), F.lit(0.0)),
        }

    return (
        _build_timeline(raw_results.filter(is_relevant), events.filter(is_relevant))
        .groupBy("id_municipio")
        .agg(F.array(*map(get_latest_record, as_of_dates)).alias("by_day"))
        .join(get_targets_for_year(targets, year), "id_municipio")
        .agg(
            explode_records(
                build_metrics(index, as_of) for index, as_of in enumerate(as_of_dates)
            )
        )
    )
