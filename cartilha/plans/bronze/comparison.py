"""Detect changes between two extractions of the municipal results."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.codes import first_match
from cartilha.functions.measures import percent
from cartilha.operators.conform import conform_to_schema
from cartilha.operators.frames import alias_columns, union_all
from cartilha.sources import files
from cartilha.sources.lake import Lake
from cartilha.sources.schemas import RAW_MUNICIPAL_RESULTS, RESULT_KEY
from cartilha.sources.states import with_territory

log = logging.getLogger(__name__)

MAX_VOLUME_CHANGE_PCT = 20


def _union_extractions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union both extractions in the declared schema so an aggregation can replace an outer join."""
    return union_all(
        conform_to_schema(df, RAW_MUNICIPAL_RESULTS).withColumn("is_new", F.lit(is_new))
        for df, is_new in ((old_df, False), (new_df, True))
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return keys that were added or removed, or whose measures changed, ignoring duplicates."""
    in_old = F.col("in_old") > 0
    in_new = F.col("in_new") > 0
    change_type = first_match(
        {
            "added": ~F.bool_or(in_old),
            "removed": ~F.bool_or(in_new),
            "changed": F.bool_or(in_old != in_new),
        }
    )
    return (
        _union_extractions(old_df, new_df)
        .groupBy(*RESULT_KEY, "taxa_alfabetizacao", "media_portugues")
        .agg(
            *alias_columns(
                in_old=F.count_if(~F.col("is_new")), in_new=F.count_if("is_new")
            )
        )
        .groupBy(*RESULT_KEY)
        .agg(
            *alias_columns(
                change_type=change_type,
                old_rows=F.sum("in_old"),
                new_rows=F.sum("in_new"),
                old_rate=F.max(F.when(in_old, F.col("taxa_alfabetizacao"))),
                new_rate=F.max(F.when(in_new, F.col("taxa_alfabetizacao"))),
            )
        )
        .filter(F.col("change_type").isNotNull())
    )


def compare_load_volumes(
    previous_df: DataFrame,
    current_df: DataFrame,
    states: DataFrame,
    max_change_pct: int = MAX_VOLUME_CHANGE_PCT,
) -> DataFrame:
    """Compare row counts per year and state between two loads and flag anomalous changes.

    A load missing most of a state's rows raises no error and barely affects the national total.
    """
    previous_count = F.count_if(~F.col("is_new"))
    current_count = F.count_if("is_new")
    alert = first_match(
        {
            "new": previous_count == 0,
            "gone": current_count == 0,
            "drop": 100 * (previous_count - current_count)
            > max_change_pct * previous_count,
            "surge": 100 * (current_count - previous_count)
            > max_change_pct * previous_count,
        },
        otherwise="ok",
    )
    change_pct = percent(current_count - previous_count, previous_count)
    return (
        with_territory(_union_extractions(previous_df, current_df), states)
        .groupBy("ano", "sigla_uf")
        .agg(
            *alias_columns(
                previous_rows=previous_count,
                current_rows=current_count,
                change_pct=change_pct,
                alert=alert,
            )
        )
    )


def publish_volume_alerts(changes: DataFrame, lake: Lake) -> DataFrame:
    """Save the volume comparison, then log every non-'ok' alert and write them to a JSON file."""
    timestamp = files.utc_timestamp()
    saved_df = lake.save(changes, "quality", "volumes", timestamp)
    alerts = [row.asDict() for row in saved_df.filter(F.col("alert") != "ok").collect()]
    for alert in alerts:
        log.warning(
            "Volume alert '%(alert)s' for %(sigla_uf)s in %(ano)s: "
            "%(previous_rows)d rows before, %(current_rows)d now",
            alert,
        )
    files.write_json(
        lake.spark, lake.path("quality", "alerts", f"volumes-{timestamp}.json"), alerts
    )
    return saved_df
