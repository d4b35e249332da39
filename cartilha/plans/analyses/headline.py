"""The five headline analyses published with every run. Metrics are rounded to one decimal place."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.domain import COMPARABLE, REPORT_YEAR
from cartilha.functions.measures import value_in_year, percent
from cartilha.operators.frames import alias_columns
from cartilha.plans.silver.rates import filter_municipal_network

TOP_GAP_COUNT = 30


def _round_metrics(**metrics: Column) -> list[Column]:
    return [F.round(metric, 1).alias(name) for name, metric in metrics.items()]


def comparable(integration: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    return integration.filter(
        (F.col("ano") == year) & (F.col("situacao_meta") == COMPARABLE)
    )


def valid_students(students: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    return students.filter((F.col("ano") == year) & F.col("aluno_valido"))


def located_results(results: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Return municipal-network results with a non-null state for ``year`` and the previous year."""
    condition = F.col("ano").isin(year - 1, year) & F.col("sigla_uf").isNotNull()
    return filter_municipal_network(results).filter(condition)


def attainment_by_region(integration: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Count the municipal networks that met their target per region, with the mean rate and gap."""
    met_target_count = F.count_if("atingiu_meta")
    return (
        comparable(integration, year)
        .groupBy("regiao")
        .agg(
            *alias_columns(municipios=F.count("*"), atingiram=met_target_count),
            *_round_metrics(
                percentual=percent(met_target_count, F.count("*")),
                taxa_media=F.avg("taxa_alfabetizacao"),
                distancia_media=F.avg("distancia_meta"),
            ),
        )
        .orderBy(F.desc("percentual"), "regiao")
    )


def score_band_distribution(students: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Return the distribution of valid students across the five score bands around the cutoff."""
    total_students = F.sum(F.count("*")).over(Window.partitionBy("ano"))
    return (
        valid_students(students, year)
        .groupBy("ano", "faixa_proximidade")
        .agg(
            F.count("*").alias("alunos"),
            *_round_metrics(
                percentual=percent(F.count("*"), total_students),
                proficiencia_media=F.avg("proficiencia"),
            ),
        )
        .drop("ano")
        .orderBy(F.asc_nulls_last("proficiencia_media"))
    )


def farthest_from_target(
    integration: DataFrame, year: int = REPORT_YEAR, count: int = TOP_GAP_COUNT
) -> DataFrame:
    """Return the ``count`` municipal networks farthest below their target."""
    metrics = _round_metrics(
        taxa_realizada=F.col("taxa_alfabetizacao"),
        meta=F.col("meta_alfabetizacao"),
        distancia=F.col("distancia_meta"),
    )
    return (
        comparable(integration, year)
        .orderBy(F.asc_nulls_last("distancia_meta"), "id_municipio")
        .limit(count)
        .select("id_municipio", "sigla_uf", "regiao", *metrics)
    )


def quarantine_by_reason(quarantine: DataFrame) -> DataFrame:
    """Count quarantined rows and distinct municipalities and states per reason."""
    counts = alias_columns(
        linhas=F.count("*"),
        municipios=F.count_distinct("id_municipio"),
        ufs=F.count_distinct("sigla_uf"),
    )
    by_reason = quarantine.groupBy("motivo_quarentena").agg(*counts)
    return by_reason.orderBy(F.desc("linhas"), "motivo_quarentena")


def state_rate_change(results: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Compare each state's mean municipal-network rate in ``year`` with the previous year."""
    previous_rate, current_rate = (
        F.avg(value_in_year("taxa_alfabetizacao", y)) for y in (year - 1, year)
    )
    metrics = {
        f"taxa_{year - 1}": previous_rate,
        f"taxa_{year}": current_rate,
        "variacao": current_rate - previous_rate,
    }
    return (
        located_results(results, year)
        .groupBy("sigla_uf")
        .agg(*_round_metrics(**metrics), (F.min("ano") < F.max("ano")).alias("in_both"))
        .filter("in_both")
        .drop("in_both")
        .orderBy(F.desc_nulls_last("variacao"), "sigla_uf")
    )
