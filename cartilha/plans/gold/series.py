"""Yearly time series of municipal network literacy rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.codes import explode_state_and_country
from cartilha.functions.measures import mean, previous_year_value
from cartilha.operators.frames import alias_columns
from cartilha.plans.silver.rates import filter_municipal_network, municipal_rates


def build_balanced_panel(results: DataFrame) -> DataFrame:
    """Build a row for every municipality and year, with the year-over-year rate change.

    Missing rates are left null rather than imputed. To avoid a join, each municipality's rates are
    collected into a map keyed by year, then looked up for each year in the exploded list of years.
    """
    valid_results = filter_municipal_network(results).dropna(
        subset=["id_municipio", "ano"]
    )
    all_years = (
        valid_results.select("ano").distinct().agg(F.collect_list("ano")).scalar()
    )
    rates_by_year = F.map_from_entries(
        F.collect_list(F.struct("ano", "taxa_alfabetizacao"))
    )
    panel = (
        municipal_rates(results, "sigla_uf")
        .groupBy("id_municipio", "sigla_uf")
        .agg(
            *alias_columns(
                rates=rates_by_year, rated_years=F.count("taxa_alfabetizacao")
            )
        )
        .withColumn("years", all_years)
        .withColumn("ano", F.explode("years"))
    )
    rate = F.try_element_at("rates", F.col("ano"))
    previous_rate = F.try_element_at("rates", F.try_subtract("ano", F.lit(1)))
    return panel.select(
        "id_municipio",
        "ano",
        "sigla_uf",
        *alias_columns(
            observed=F.map_contains_key("rates", F.col("ano")),
            taxa_alfabetizacao=rate,
            previous_rate=previous_rate,
            rate_change=rate - previous_rate,
            complete_series=F.col("rated_years") == F.size("years"),
        ),
    )


def compute_state_dispersion(results: DataFrame) -> DataFrame:
    """Compute municipal rate dispersion by state and nationally, with its year-over-year change."""
    rate = F.col("taxa_alfabetizacao")
    dispersion = (
        municipal_rates(results, "sigla_uf")
        .dropna(subset=["sigla_uf", "taxa_alfabetizacao"])
        .withColumn("sigla_uf", explode_state_and_country())
        .groupBy("ano", "sigla_uf")
        .agg(
            *alias_columns(
                municipalities=F.count("*"),
                mean_rate=mean(rate),
                min_rate=F.min(rate),
                max_rate=F.max(rate),
                rate_range=F.max(rate) - F.min(rate),
                stddev_rate=F.stddev_samp(rate),
            )
        )
    )
    stddev_change = F.col("stddev_rate") - previous_year_value(
        "stddev_rate", series="sigla_uf"
    )
    return dispersion.withColumn("stddev_change", stddev_change)
