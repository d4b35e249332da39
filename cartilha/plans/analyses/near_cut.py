"""Analyses of students just below the literacy cutoff, where intervention has the most impact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.domain import LITERACY_CUTOFF, NEAR_CUTOFF_MARGIN, REPORT_YEAR
from cartilha.functions.measures import (
    clamp,
    value_in_year,
    percent,
    weighted_mean,
    weighted_percent,
)
from cartilha.functions.scores import (
    is_tested,
    is_just_below_cutoff,
    meets_cutoff,
    score_band,
)
from cartilha.operators.frames import deduplicate_with_counts, alias_columns
from cartilha.operators.joins import look_up
from cartilha.operators.ordering import greatest_per_key, add_running_totals
from cartilha.plans.silver.rates import filter_municipal_network
from cartilha.plans.silver.targets import get_targets_for_year
from cartilha.sources.scratch import materialize

# Floating-point tolerance: a rate at most this far below its target counts as meeting it.
RATE_TOLERANCE = 1e-9
# Width, in score points, of the buckets used to pre-aggregate students below the cutoff.
SCORE_BUCKET_WIDTH = 4


def _filter_scored_students(students: DataFrame) -> DataFrame:
    return students.filter(is_tested()).dropna(
        subset=["ano", "id_municipio", "proficiencia"]
    )


def near_cut_students(students: DataFrame) -> DataFrame:
    """Count students just below the cutoff per year and municipality, with the rate if they met it."""
    literate_pct = weighted_percent(meets_cutoff(), "peso_aluno")
    near_cutoff_pct = weighted_percent(is_just_below_cutoff(), "peso_aluno")
    shortfall = F.when(is_just_below_cutoff(), LITERACY_CUTOFF - F.col("proficiencia"))
    return (
        _filter_scored_students(students)
        .groupBy("ano", "id_municipio")
        .agg(
            *alias_columns(
                scored_students=F.count("*"),
                near_cut_students=F.count_if(is_just_below_cutoff()),
                literacy_rate=literate_pct,
                near_cut_pct=near_cutoff_pct,
                reachable_rate=literate_pct + near_cutoff_pct,
                mean_points_short=weighted_mean(shortfall, "peso_aluno"),
            )
        )
    )


def students_needed_for_target(
    students: DataFrame, targets: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the minimum additional literate students each below-target municipality needs.

    Students are selected by descending score, then descending weight. Pre-aggregating by score
    bucket identifies the bucket where the target is met, so only its students need to be sorted.
    """
    target_col = f"meta_{year}"
    shortfall = clamp(LITERACY_CUTOFF - F.col("proficiencia"), (0, LITERACY_CUTOFF))
    scored_students = _filter_scored_students(
        filter_municipal_network(students, year)
    ).select(
        "id_municipio",
        "proficiencia",
        "peso_aluno",
        F.ceil(shortfall / SCORE_BUCKET_WIDTH).alias("step"),
    )
    threshold_buckets = materialize(
        _find_threshold_buckets(
            scored_students, get_targets_for_year(targets, year), target_col
        )
    )

    bucket_students = look_up(
        scored_students, threshold_buckets, ["id_municipio", "step"], "left_semi"
    )
    candidates = deduplicate_with_counts(bucket_students)
    student_count = F.col("_copies")
    weight = F.col("peso_aluno")
    sort_key = F.struct(*alias_columns(score=-F.col("proficiencia"), weight=-weight))
    increments = {"lifted": student_count, "lifted_weight": student_count * weight}
    running_totals = add_running_totals(
        candidates.withColumn("turn", sort_key), ["id_municipio"], ["turn"], increments
    )

    # The target is met in the last group of tied students that starts with a positive weight gap.
    remaining_weight = F.col("missing_weight") - (
        F.col("lifted_weight") - student_count * weight
    )
    preceding_count = F.col("lifted_before") + F.col("lifted") - student_count
    required_count = preceding_count + F.ceil(
        F.least(remaining_weight / weight, student_count)
    )
    return (
        look_up(running_totals, threshold_buckets, ["id_municipio"], "inner")
        .filter(remaining_weight > 0)
        .groupBy("id_municipio", "literacy_rate", target_col)
        .agg(
            *alias_columns(
                students_needed=F.max(required_count),
                lowest_score=F.min("proficiencia"),
            )
        )
        .withColumn(
            "within_near_band",
            F.col("lowest_score") >= LITERACY_CUTOFF - NEAR_CUTOFF_MARGIN,
        )
    )


def _find_threshold_buckets(
    scored_students: DataFrame, targets: DataFrame, target_col: str
) -> DataFrame:
    """Return each below-target municipality's last bucket that starts with a positive weight gap.

    Bucket 0 (``step == 0``) contains the students who already meet the cutoff.
    """
    municipality_window = Window.partitionBy("id_municipio")
    preceding_window = municipality_window.orderBy("step").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_literate = F.col("step") == 0
    total_weight = F.sum("weight").over(municipality_window)

    def sum_preceding(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))

    bucket_start_metrics = alias_columns(
        literacy_rate=percent(
            sum_preceding(F.when(is_literate, F.col("weight"))), total_weight
        ),
        lifted_before=sum_preceding(F.when(~is_literate, F.col("students"))),
        missing_weight=(F.col(target_col) - RATE_TOLERANCE) / 100 * total_weight
        - sum_preceding(F.col("weight")),
    )
    return (
        scored_students.groupBy("id_municipio", "step")
        .agg(*alias_columns(students=F.count("*"), weight=F.sum("peso_aluno")))
        .join(targets.filter(F.col(target_col) <= 100), "id_municipio")
        .select("id_municipio", "step", target_col, *bucket_start_metrics)
        .filter(~is_literate & (F.col("missing_weight") > 0))
        .transform(greatest_per_key, ["id_municipio"], ["step"])
    )


def student_band_transitions(students: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Count score band transitions for students enrolled in both ``year`` and the previous year."""
    valid_score = F.when(F.col("aluno_valido"), F.col("proficiencia"))
    cohort = (
        students.filter(
            F.col("ano").isin(year - 1, year) & F.col("id_aluno").isNotNull()
        )
        .groupBy("id_aluno")
        .agg(
            *alias_columns(
                before=F.max(value_in_year(valid_score, year - 1)),
                after=F.max(value_in_year(valid_score, year)),
                in_both=F.min("ano") < F.max("ano"),
            )
        )
        .filter("in_both")
    )
    previous_score = F.col("before")
    current_score = F.col("after")
    from_band_col = f"band_{year - 1}"
    to_band_col = f"band_{year}"
    from_band_total = F.sum(F.count("*")).over(Window.partitionBy(from_band_col))
    return (
        cohort.withColumns(
            {
                from_band_col: score_band(previous_score),
                to_band_col: score_band(current_score),
            }
        )
        .groupBy(from_band_col, to_band_col)
        .agg(
            *alias_columns(
                students=F.count("*"),
                share_pct=percent(F.count("*"), from_band_total),
                mean_gain=F.avg(current_score - previous_score),
            )
        )
    )
