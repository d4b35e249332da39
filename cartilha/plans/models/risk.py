"""Predict the risk of missing next year's target and rank municipalities for extra resources.

``targets`` must hold the current targets, with a ``meta_<year>`` column for each required year.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.domain import RATE_RANGE, REPORT_YEAR
from cartilha.functions.measures import clamp, value_in_year
from cartilha.operators.frames import alias_columns
from cartilha.operators.ordering import add_global_row_number
from cartilha.plans.models.examples import (
    build_profiles_for_years,
    build_feature_columns,
    with_next_rate,
)
from cartilha.plans.models.learning import LogisticClassifier, assign_folds
from cartilha.sources.scratch import materialize


def _build_profiles_with_targets(
    results: DataFrame, students: DataFrame, targets: DataFrame, *years: int
) -> DataFrame:
    profiles = with_next_rate(
        build_profiles_for_years(results, students, *years), results
    )
    next_target = F.coalesce(
        *(value_in_year(f"meta_{year + 1}", year) for year in years)
    )
    joined_df = profiles.join(targets, "id_municipio").withColumn(
        "next_target", next_target
    )
    return joined_df.select(*profiles.columns, "next_target").dropna(
        subset="next_target"
    )


def _is_target_missed() -> Column:
    return F.col("next_rate") < F.col("next_target")


def _build_classifier() -> LogisticClassifier:
    gap_to_target = clamp("next_target", RATE_RANGE) - clamp(
        "taxa_alfabetizacao", RATE_RANGE
    )
    return LogisticClassifier(
        [*build_feature_columns(), gap_to_target],
        _is_target_missed(),
        fallback=F.lit(0.5),
    )


def target_miss_risk(
    results: DataFrame, students: DataFrame, targets: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each municipality's out-of-fold risk of missing its ``year`` target, highest first."""
    labeled_df = _build_profiles_with_targets(
        results, students, targets, year - 1
    ).dropna(subset="next_rate")
    examples = assign_folds(labeled_df, "id_municipio")
    return examples.select(
        "id_municipio",
        F.col("next_target").alias(f"meta_{year}"),
        _is_target_missed().alias("missed"),
        "fold_number",
        _build_classifier().cross_fit(examples).alias("risk"),
    ).orderBy(F.desc("risk"), "id_municipio")


def resource_priority(
    results: DataFrame, students: DataFrame, targets: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Rank municipalities by target-miss risk for ``year + 1`` multiplied by student count.

    The model is trained on the outcomes of ``year`` and then applied to the following year.
    """
    profiles = materialize(
        _build_profiles_with_targets(results, students, targets, year - 1, year)
    )
    risk = _build_classifier().fit(
        profiles.filter(F.col("ano") == year - 1).dropna(subset="next_rate")
    )
    scored_df = profiles.filter(F.col("ano") == year).select(
        "id_municipio",
        F.col("taxa_alfabetizacao").alias(f"taxa_{year}"),
        F.col("next_target").alias(f"meta_{year + 1}"),
        "students",
        *alias_columns(risk=risk, priority=risk * F.col("students")),
    )
    ranked_df = add_global_row_number(
        scored_df, "priority_rank", -F.col("priority"), F.col("id_municipio")
    )
    return ranked_df.orderBy("priority_rank")
