"""Plausibility checks that detect silent data errors in an otherwise successful run."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.domain import RATE_RANGE
from cartilha.functions.codes import (
    first_match,
    network_code,
    network_name,
    explode_state_and_country,
)
from cartilha.functions.conversions import safe_cast
from cartilha.functions.measures import percent
from cartilha.operators.frames import explode_records, alias_columns, measure_each_table
from cartilha.plans.silver.integration import needs_quarantine
from cartilha.plans.silver.targets import TARGET_LEVELS
from cartilha.sources.readers import Source
from cartilha.sources.schemas import ASSESSMENT_TABLES, INT
from cartilha.sources.scratch import materialize
from cartilha.sources.states import with_territory

log = logging.getLogger(__name__)

MAX_QUARANTINE_PCT = 10
# An excess within this many standard deviations may be sampling noise.
SAMPLING_ERROR_MARGIN = 3


def compute_quarantine_rates(
    integration: DataFrame, threshold_pct: float = MAX_QUARANTINE_PCT
) -> DataFrame:
    """Compute the quarantine rate by year and state, and flag implausibly high rates.

    A few municipalities always lack a target. A high rate means that targets were not loaded or
    failed to join, neither of which raises an error. A small state may exceed the threshold by
    chance, so only a statistically significant excess is flagged.
    """
    result_count = F.count("*")
    quarantined_count = F.count_if(needs_quarantine())
    excess = (100 * quarantined_count - threshold_pct * result_count).cast("double")
    variance = result_count * threshold_pct * (100 - threshold_pct)
    metrics = alias_columns(
        results=result_count,
        quarantined=quarantined_count,
        quarantined_pct=percent(quarantined_count, result_count),
        implausible=excess * F.abs(excess) > SAMPLING_ERROR_MARGIN**2 * variance,
    )
    state_and_country_df = integration.withColumn(
        "sigla_uf", explode_state_and_country()
    )
    return state_and_country_df.groupBy("ano", "sigla_uf").agg(*metrics)


def log_quarantine_alerts(rates: DataFrame) -> DataFrame:
    """Log an alert for each flagged year and state, and return all quarantine rates."""
    rates = materialize(rates)
    for alert in rates.filter("implausible").collect():
        log.warning(
            "Quarantine alert for %(sigla_uf)s in %(ano)s: %(quarantined)d of %(results)d results",
            alert.asDict(),
        )
    return rates


def find_target_trajectory_anomalies(targets: DataFrame) -> DataFrame:
    """Find effective targets that are out of range, below the previous one, or null mid-series."""
    entity_keys = ["nivel_territorial", "id_municipio", "sigla_uf", "rede_codigo"]
    year_window = Window.partitionBy(*entity_keys).orderBy("ano_meta")
    preceding_window = year_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = year_window.rowsBetween(1, Window.unboundedFollowing)
    target = F.col("meta_alfabetizacao")
    previous = F.col("previous_target")
    window_columns = {
        "previous_target": F.last(target, ignorenulls=True).over(preceding_window),
        "later_targets": F.count(target).over(following_window),
    }
    anomaly_type = first_match(
        {
            "out_of_range": ~target.between(*RATE_RANGE),
            "falls": (target < previous) & previous.between(*RATE_RANGE),
            "gap": target.isNull()
            & previous.isNotNull()
            & (F.col("later_targets") > 0),
        }
    )
    anomalies = (
        targets.withColumns(window_columns)
        .withColumn("fault", anomaly_type)
        .dropna(subset="fault")
    )
    return anomalies.select(*entity_keys, "ano_meta", target, previous, "fault")


def refining_losses(raw: Source, states: DataFrame) -> DataFrame:
    """Count raw values that cannot be decoded and silently become null in the silver layer."""
    target_tables = {level.table for level in TARGET_LEVELS}

    def decode_metrics(
        raw_col: str, silver_col: str, decoded: Column
    ) -> dict[str, Column]:
        return {
            "column_name": F.lit(raw_col),
            "refined_column": F.lit(silver_col),
            "filled_values": F.count(raw_col),
            "lost_values": F.count(raw_col) - F.count(decoded),
        }

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        if table_name in target_tables:
            level_col = "nivel_alfabetizacao"
            level = safe_cast(F.col(level_col), df.schema[level_col].dataType, INT)
            network_metrics = decode_metrics(
                "rede", "rede_codigo", network_code("rede")
            )
            return df.agg(
                explode_records(
                    [network_metrics, decode_metrics(level_col, level_col, level)]
                )
            )
        if "id_municipio" in df.columns:
            territory_col = "id_municipio"
            enriched_df = with_territory(df, states)
        else:
            territory_col = "sigla_uf"
            enriched_df = df.join(states, "sigla_uf", "left")
        network_metrics = decode_metrics("rede", "rede_nome", network_name("rede"))
        return enriched_df.agg(
            explode_records(
                [
                    network_metrics,
                    decode_metrics(territory_col, "regiao", F.col("regiao")),
                ]
            )
        )

    return measure_each_table(raw.tables(ASSESSMENT_TABLES), profile_table)
