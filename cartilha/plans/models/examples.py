"""Training examples that pair a municipal network's features with its next-year literacy rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.domain import RATE_RANGE, SCORE_RANGE
from cartilha.functions.measures import clamp
from cartilha.plans.gold.features import GRAIN, build_municipal_profiles
from cartilha.plans.silver.rates import municipal_rates


def build_profiles_for_years(
    results: DataFrame, students: DataFrame, *years: int
) -> DataFrame:
    """Build profiles with a non-null rate, using only ``years`` so later data cannot leak in."""
    year_filter = F.col("ano").isin(*years)
    profiles = build_municipal_profiles(
        results.filter(year_filter), students.filter(year_filter)
    )
    return profiles.dropna(subset="taxa_alfabetizacao").drop("schools")


def with_next_rate(profiles: DataFrame, results: DataFrame) -> DataFrame:
    labels = municipal_rates(results).withColumnRenamed(
        "taxa_alfabetizacao", "next_rate"
    )
    return profiles.join(
        labels.withColumn("ano", F.try_subtract("ano", F.lit(1))), GRAIN, "left"
    )


def build_feature_columns() -> list[Column]:
    """Return the feature expressions, clamping out-of-range values so they cannot skew the fit."""
    rate = clamp("taxa_alfabetizacao", RATE_RANGE)
    return [
        rate,
        F.coalesce("recomputed_rate", rate),
        clamp("media_portugues", SCORE_RANGE),
        F.col("participation_pct"),
        F.col("near_cut_pct"),
        F.log1p("students"),
    ]
