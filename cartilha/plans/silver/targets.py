"""Unpivot wide target tables (one column per target year) into one long-format table.

In the wide tables ``ano`` is the vintage, the year in which the row was published. Later vintages
revise or withdraw earlier targets.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.domain import (
    MUNICIPAL_LEVEL,
    MUNICIPAL_NETWORK,
    NATIONAL_LEVEL,
    NETWORK_NAMES,
    STATE_LEVEL,
)
from cartilha.functions.codes import network_code, network_name
from cartilha.operators.conform import conform_to_schema
from cartilha.operators.frames import explode_records
from cartilha.sources.schemas import DOUBLE, INT, TEXT, schema

TARGET_COLUMN = "meta_alfabetizacao"
TARGET_PREFIX = f"{TARGET_COLUMN}_"
LITERACY_LEVEL_COLUMN = "nivel_alfabetizacao"

# Compared in this order when rows have the same vintage and target. The highest value is kept.
TIE_BREAKERS = (LITERACY_LEVEL_COLUMN, "taxa_alfabetizacao", "percentual_participacao")


class TargetLevel(NamedTuple):
    """A territorial level that has targets, with its raw table and entity key columns."""

    name: str
    table: str
    entity: tuple[str, ...]


MUNICIPAL_TARGET_LEVEL = TargetLevel(
    MUNICIPAL_LEVEL, "metas_municipios", ("id_municipio",)
)
STATE_TARGET_LEVEL = TargetLevel(STATE_LEVEL, "metas_uf", ("sigla_uf",))
NATIONAL_TARGET_LEVEL = TargetLevel(NATIONAL_LEVEL, "metas_brasil", ())
TARGET_LEVELS = (MUNICIPAL_TARGET_LEVEL, STATE_TARGET_LEVEL, NATIONAL_TARGET_LEVEL)


def get_target_years(wide_df: DataFrame, prefix: str = TARGET_PREFIX) -> list[int]:
    """Parse the target years from the column names, so a new year needs no code change."""
    matches = (
        re.fullmatch(prefix + "([0-9]{4})", column) for column in wide_df.columns
    )
    years = sorted(int(match[1]) for match in matches if match)
    if not years:
        raise ValueError(f"No {prefix}<year> column among {wide_df.columns}")
    return years


def conform_targets(
    wide_df: DataFrame, level: TargetLevel, years: Sequence[int] = ()
) -> DataFrame:
    """Conform a wide table to its schema, keeping target columns only for ``years``."""
    expected_schema = schema(
        ano=INT,
        **dict.fromkeys(level.entity, TEXT),
        rede=TEXT,
        taxa_alfabetizacao=DOUBLE,
        **{f"{TARGET_PREFIX}{year}": DOUBLE for year in years},
        nivel_alfabetizacao=INT,
        percentual_participacao=DOUBLE,
    )
    return conform_to_schema(wide_df, expected_schema)


def _latest_target_agg(year: int, tie_breakers: Sequence[str]) -> Column:
    """Return an aggregate expression that selects a year's target from the latest vintage.

    The latest vintage is used even if its target is null, which is how a target is withdrawn.
    """
    sort_fields = [
        "ano AS safra",
        f"{TARGET_PREFIX}{year} AS {TARGET_COLUMN}",
        *tie_breakers,
    ]
    return F.expr(f"max(struct({', '.join(sort_fields)}))")


def get_latest_targets(wide_df: DataFrame, level: TargetLevel) -> DataFrame:
    """Return the latest target per entity, network and target year, including withdrawn targets.

    A single aggregation over the wide rows selects the latest record for every year, so only those
    records are unpivoted.
    """
    years = get_target_years(wide_df)
    latest_records = (
        {"ano_meta": F.lit(year), "winner": _latest_target_agg(year, TIE_BREAKERS)}
        for year in years
    )
    return (
        conform_targets(wide_df, level, years)
        .groupBy(*level.entity, network_code("rede").alias("rede_codigo"))
        .agg(explode_records(latest_records))
        .select(
            F.lit(level.name).alias("nivel_territorial"),
            *level.entity,
            "rede_codigo",
            network_name("rede_codigo").alias("rede_nome"),
            "ano_meta",
            "winner.*",
        )
    )


def filter_raw_municipal_targets(wide_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Conform raw targets and keep the municipal-network rows that have a municipality id."""
    conformed_df = conform_targets(wide_df, MUNICIPAL_TARGET_LEVEL, years).dropna(
        subset="id_municipio"
    )
    return conformed_df.filter(F.col("rede") == NETWORK_NAMES[MUNICIPAL_NETWORK])


def current_targets(
    wide_df: DataFrame, years: Sequence[int] = (), levels: bool = False
) -> DataFrame:
    """Return one row per municipal network, with each year's latest target as ``meta_<year>``.

    Prefer this format for joins: it is smaller than the long table and reads only the columns for
    the requested years. ``levels`` adds the latest record's literacy level as ``nivel_<year>``.
    """
    years = years or get_target_years(wide_df)
    agg_columns = []
    for year in years:
        latest_record = _latest_target_agg(
            year, [LITERACY_LEVEL_COLUMN] if levels else []
        )
        agg_columns.append(latest_record[TARGET_COLUMN].alias(f"meta_{year}"))
        if levels:
            agg_columns.append(
                latest_record[LITERACY_LEVEL_COLUMN].alias(f"nivel_{year}")
            )
    return (
        filter_raw_municipal_targets(wide_df, years)
        .groupBy("id_municipio")
        .agg(*agg_columns)
    )


def is_municipal_network_target() -> Column:
    """Return a predicate for the long-format targets that apply to municipal-network results."""
    return (
        (F.col("nivel_territorial") == MUNICIPAL_LEVEL)
        & (F.col("rede_codigo") == MUNICIPAL_NETWORK)
        & F.col("id_municipio").isNotNull()
    )


def filter_municipal_network_targets(targets_df: DataFrame) -> DataFrame:
    return targets_df.filter(is_municipal_network_target())


def get_targets_for_year(current_targets_df: DataFrame, year: int) -> DataFrame:
    """Select ``id_municipio`` and ``meta_<year>`` from the current targets, dropping nulls."""
    return current_targets_df.select("id_municipio", f"meta_{year}").dropna()
