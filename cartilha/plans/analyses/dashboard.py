"""Pre-aggregated tables that let the management dashboard avoid scanning student-level data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.domain import (
    COMPARABLE,
    COUNTRY,
    NATIONAL_LEVEL,
    REGION_LEVEL,
    STATE_LEVEL,
)
from cartilha.functions.measures import percent, total, previous_year_value
from cartilha.functions.scores import SCORE_BANDS, tested_weight
from cartilha.operators.frames import explode_records, alias_columns, union_all
from cartilha.plans.silver.integration import needs_quarantine
from cartilha.plans.silver.rates import filter_municipal_network, municipal_rates
from cartilha.plans.silver.tables import INTEGRATION, MUNICIPAL_RESULTS, STUDENTS
from cartilha.session import map_concurrently
from cartilha.sources.lake import GOLD, Lake, TableReader

PANEL_GRAIN = ["nivel_territorial", "entity_id", "ano"]


def _aggregate_by_territory(rows: DataFrame, **metrics: Column) -> DataFrame:
    """Aggregate additive metrics by year at the state, regional and national levels.

    Rows with an unknown state contribute only to the national totals.
    """
    entity_by_level = {
        STATE_LEVEL: F.col("sigla_uf"),
        REGION_LEVEL: F.col("regiao"),
        NATIONAL_LEVEL: F.lit(COUNTRY),
    }
    levels = (
        {"nivel_territorial": F.lit(level), "entity_id": entity}
        for level, entity in entity_by_level.items()
    )
    return (
        rows.groupBy("ano", "regiao", "sigla_uf")
        .agg(*alias_columns(**metrics))
        .select("*", explode_records(levels))
        .dropna(subset=PANEL_GRAIN)
        .groupBy(*PANEL_GRAIN)
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def build_attainment_panel(integration: DataFrame) -> DataFrame:
    """Summarize target coverage, attainment and mean distance to target."""
    totals = _aggregate_by_territory(
        integration,
        results=F.count("*"),
        with_target=F.count_if(F.col("situacao_meta") == COMPARABLE),
        met_target=F.count_if("atingiu_meta"),
        quarantined=F.count_if(needs_quarantine()),
        distance=F.sum("distancia_meta"),
        measured=F.count("distancia_meta"),
    )
    ratios = alias_columns(
        met_target_pct=percent("met_target", "with_target"),
        mean_distance=F.try_divide("distance", "measured"),
    )
    return totals.select(
        *PANEL_GRAIN, "results", "with_target", "met_target", "quarantined", *ratios
    )


def build_student_panel(students: DataFrame) -> DataFrame:
    """Summarize enrolment, participation, literacy and score bands for municipal networks."""
    weight = tested_weight()
    band = F.col("faixa_proximidade")
    totals = _aggregate_by_territory(
        filter_municipal_network(students),
        students=F.count("*"),
        valid=F.count_if("aluno_valido"),
        weight=F.sum(weight),
        literate=total(weight, where=F.col("alfabetizado")),
        **{name: total(weight, where=band == name) for name in SCORE_BANDS},
    )
    ratios = alias_columns(
        participation_pct=percent("valid", "students"),
        literacy_rate=percent("literate", "weight"),
        **{f"{name}_pct": percent(name, "weight") for name in SCORE_BANDS},
    )
    return totals.select(*PANEL_GRAIN, "students", *ratios)


def build_trend_panel(results: DataFrame) -> DataFrame:
    """Compute the mean municipal rate and year-over-year improved and stagnant counts."""
    rate = F.col("taxa_alfabetizacao")
    yoy_change = rate - previous_year_value("taxa_alfabetizacao", series="id_municipio")
    totals = _aggregate_by_territory(
        municipal_rates(results, "sigla_uf", "regiao").withColumn("change", yoy_change),
        municipalities=F.count(rate),
        rates=F.sum(rate),
        improved=F.count_if(F.col("change") > 0),
        stagnant=F.count_if(F.col("change") <= 0),
        changes=F.sum("change"),
    )
    ratios = alias_columns(
        mean_rate=F.try_divide("rates", "municipalities"),
        mean_change=F.try_divide("changes", F.col("improved") + F.col("stagnant")),
    )
    return totals.select(
        *PANEL_GRAIN, "municipalities", "improved", "stagnant", *ratios
    )


def publish_dashboard(
    refined: TableReader, target_gaps: DataFrame, lake: Lake
) -> dict[str, DataFrame]:
    """Overwrite the extracts under ``gold/dashboard`` and return them keyed by panel name.

    ``target_gaps`` is the analytical table of distances to target. Its state and national rows
    form the ``public_network`` panel.
    """
    public_network_gaps = target_gaps.filter(
        F.col("nivel_territorial").isin(STATE_LEVEL, NATIONAL_LEVEL)
    )
    metric_cols = ["taxa_alfabetizacao", "meta_alfabetizacao", "distancia_meta"]
    panel_builders = {
        "students": lambda: build_student_panel(refined.read(STUDENTS)),
        "attainment": lambda: build_attainment_panel(refined.read(INTEGRATION)),
        "trend": lambda: build_trend_panel(refined.read(MUNICIPAL_RESULTS)),
        "public_network": lambda: public_network_gaps.select(
            *PANEL_GRAIN, *metric_cols
        ),
    }
    return map_concurrently(
        lake.spark,
        lambda name: lake.save(panel_builders[name](), GOLD, "dashboard", name),
        panel_builders,
    )


def unpivot_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all panels into one long table with a row per panel, territory, year and metric."""

    def unpivot(name: str, panel: DataFrame) -> DataFrame:
        metrics = [
            F.col(column).cast("double")
            for column in panel.columns
            if column not in PANEL_GRAIN
        ]
        long_df = panel.select(*PANEL_GRAIN, *metrics).unpivot(
            PANEL_GRAIN, None, "metric", "value"
        )
        return long_df.select(F.lit(name).alias("panel"), "*")

    return union_all(unpivot(name, panel) for name, panel in panels.items())
