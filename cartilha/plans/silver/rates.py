"""Aggregate results to one literacy rate per municipality and year for downstream analyses.

The source may publish several rows per municipality, year and network; their rates are averaged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.domain import MUNICIPAL_NETWORK
from cartilha.functions.measures import value_in_year, mean


def filter_municipal_network(fact_df: DataFrame, year: int | None = None) -> DataFrame:
    """Filter result or student rows to municipal networks, and optionally to one year."""
    fact_df = fact_df.filter(F.col("rede_codigo") == MUNICIPAL_NETWORK)
    return fact_df if year is None else fact_df.filter(F.col("ano") == year)


def municipal_rates(results_df: DataFrame, *territory_columns: str) -> DataFrame:
    """Average the municipal-network rate by municipality, year and ``territory_columns``."""
    return (
        filter_municipal_network(results_df)
        .dropna(subset=["id_municipio", "ano"])
        .groupBy("id_municipio", "ano", *territory_columns)
        .agg(mean("taxa_alfabetizacao").alias("taxa_alfabetizacao"))
    )


def pivot_rates_by_year(
    results_df: DataFrame, years: Sequence[int], *group_columns: str
) -> DataFrame:
    """Pivot rates to ``taxa_<year>`` by municipality and ``group_columns``, without a self-join."""
    rate_columns = (
        mean(value_in_year("taxa_alfabetizacao", year)).alias(f"taxa_{year}")
        for year in years
    )
    predicate = F.col("id_municipio").isNotNull() & F.col("ano").isin(*years)
    return (
        results_df.filter(predicate)
        .groupBy("id_municipio", *group_columns)
        .agg(*rate_columns)
    )
