"""Model features by municipal network and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.measures import mean, percent, previous_year_value
from cartilha.functions.scores import is_just_below_cutoff, literacy_rate
from cartilha.operators.frames import alias_columns
from cartilha.plans.silver.rates import filter_municipal_network
from cartilha.plans.silver.targets import filter_municipal_network_targets

GRAIN = ["id_municipio", "ano"]


def build_municipal_profiles(
    results: DataFrame, students: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join published results to student aggregates by municipality and year.

    Both sides are aggregated to that grain first, so large municipalities do not skew the join.
    ``extra_cols`` lists additional territory columns to keep from ``results``.
    """
    published_metrics = (
        filter_municipal_network(results)
        .dropna(subset=GRAIN)
        .groupBy(*GRAIN, *extra_cols)
        .agg(
            *(
                mean(name).alias(name)
                for name in ("taxa_alfabetizacao", "media_portugues")
            )
        )
    )
    is_valid = F.col("aluno_valido")
    student_metrics = (
        filter_municipal_network(students)
        .groupBy(*GRAIN)
        .agg(
            *alias_columns(
                students=F.count("*"),
                schools=F.count_distinct("id_escola"),
                participation_pct=percent(F.count_if(is_valid), F.count("*")),
                near_cut_pct=percent(
                    F.count_if(is_valid & is_just_below_cutoff()), F.count_if(is_valid)
                ),
                recomputed_rate=literacy_rate(),
            )
        )
    )
    return published_metrics.join(student_metrics, GRAIN, "left").fillna(
        0, ["students", "schools"]
    )


def build_model_features(
    results: DataFrame, students: DataFrame, targets: DataFrame
) -> DataFrame:
    """Build municipal profiles with the previous year's rate and the next year's target."""
    next_target_cols = alias_columns(
        ano=F.try_subtract("ano_meta", F.lit(1)),
        next_target=F.col("meta_alfabetizacao"),
    )
    next_targets = filter_municipal_network_targets(targets).select(
        "id_municipio", *next_target_cols
    )
    profiles = build_municipal_profiles(results, students, "regiao").join(
        next_targets, GRAIN, "left"
    )
    return profiles.withColumn(
        "previous_rate", previous_year_value("taxa_alfabetizacao", "id_municipio")
    )
