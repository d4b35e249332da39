"""Two-way models for absence weight calibration and booklet effects controlling for school.

Both aggregate students once into cells by unit (municipality or school) and category (network or
booklet). The cells are cached and partitioned by unit, so each iteration solves the unit effects
locally and shuffles only one sum per category.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.functions.measures import percent, total
from cartilha.functions.scores import tested_weight
from cartilha.operators.fixed_point import solve_fixed_point
from cartilha.operators.frames import alias_columns
from cartilha.operators.joins import look_up
from cartilha.sources.scratch import materialize

# Upper bound on the relative error between a network's total calibrated weight and its enrollment.
CALIBRATION_TOLERANCE = 1e-8
# Convergence threshold: the maximum change in any booklet effect per iteration, in score points.
EFFECT_TOLERANCE = 1e-6


def _fit_category_effects(
    cells: DataFrame,
    unit_key: Sequence[str],
    category_key: Sequence[str],
    unit_effect: Column,
    category_effect: Column,
    tolerance: float,
) -> DataFrame:
    """Fit each category's ``value`` by alternating unit and category updates until convergence.

    ``unit_effect`` is a window expression that computes ``level`` from the categories' ``value``.
    ``category_effect`` is an aggregate expression that computes the next ``value`` from ``level``.
    """
    partitioned_cells = (
        cells.repartition(*unit_key).sortWithinPartitions(*unit_key).persist()
    )

    def update_effects(effects: DataFrame) -> DataFrame:
        fitted_cells = partitioned_cells.join(effects, list(category_key)).withColumn(
            "level", unit_effect
        )
        return fitted_cells.groupBy(*category_key).agg(category_effect.alias("value"))

    try:
        return solve_fixed_point(
            partitioned_cells.select(*category_key).distinct(),
            update_effects,
            tolerance,
        )
    finally:
        partitioned_cells.unpersist()


def calibrate_rates_for_absence(students: DataFrame) -> DataFrame:
    """Compute literacy rates by state and network, before and after adjusting for absence.

    Uses raking (iterative proportional fitting): the weights of tested students are scaled by a
    municipality factor and a network factor until they sum to the enrollment totals of both.
    """
    municipality_key = ["ano", "id_municipio"]
    network_key = ["ano", "rede_codigo"]
    cells = materialize(
        students.dropna(subset=["ano", "id_municipio", "rede_codigo"])
        .groupBy("ano", "sigla_uf", "id_municipio", "rede_codigo")
        .agg(
            *alias_columns(
                enrolled=F.count("*"),
                weight=F.sum(tested_weight()),
                literate=total(tested_weight(), where=F.col("alfabetizado")),
            )
        )
        .filter(F.col("weight").isNotNull())
    )

    # Fit the network factor in log space to keep it positive.
    network_factor = F.exp("value")
    weight = F.col("weight")
    level = F.col("level")
    window = Window.partitionBy(*municipality_key)
    municipal_factor = F.try_divide(
        F.sum("enrolled").over(window), F.sum(weight * network_factor).over(window)
    )
    log_network_factor = F.log(F.try_divide(F.sum("enrolled"), F.sum(weight * level)))
    log_factors = _fit_category_effects(
        cells,
        municipality_key,
        network_key,
        municipal_factor,
        log_network_factor,
        CALIBRATION_TOLERANCE,
    )

    scale = level * network_factor
    return (
        look_up(cells, log_factors, network_key, "inner")
        .withColumn("level", municipal_factor)
        .groupBy("ano", "sigla_uf", "rede_codigo")
        .agg(
            *alias_columns(
                students=F.sum("enrolled"),
                calibrated_weight=F.sum(weight * scale),
                original_rate=percent(F.sum("literate"), F.sum(weight)),
                calibrated_rate=percent(
                    F.sum(F.col("literate") * scale), F.sum(weight * scale)
                ),
            )
        )
    )


def estimate_booklet_effects(students: DataFrame) -> DataFrame:
    """Compute each booklet's mean score, both raw and adjusted for school effects.

    Each score is modeled as a school effect plus a booklet effect, so a booklet does not appear
    easier just because it was assigned to high-performing schools.
    """
    school_key = ["ano", "id_escola"]
    booklet_key = ["ano", "caderno"]
    cells = materialize(
        students.filter("aluno_valido")
        .dropna(subset=["ano", "id_escola", "caderno", "proficiencia"])
        .groupBy("ano", "id_escola", "caderno")
        .agg(*alias_columns(students=F.count("*"), points=F.sum("proficiencia")))
    )

    def sum_residuals(effect_col: str) -> Column:
        return F.sum(F.col("points") - F.col("students") * F.col(effect_col))

    window = Window.partitionBy(*school_key)
    school_effect = sum_residuals("value").over(window) / F.sum("students").over(window)
    booklet_effect = sum_residuals("level") / F.sum("students")
    effects = _fit_category_effects(
        cells, school_key, booklet_key, school_effect, booklet_effect, EFFECT_TOLERANCE
    )

    mean_score = F.sum("points") / F.sum("students")
    return (
        cells.groupBy(*booklet_key)
        .agg(*alias_columns(students=F.sum("students"), raw_mean=mean_score))
        .join(effects, booklet_key)
        .join(cells.groupBy("ano").agg(mean_score.alias("year_mean")), "ano")
        .withColumn("adjusted_mean", F.col("year_mean") + F.col("value"))
        .drop("year_mean", "value")
    )
