"""Detect and suppress groups small enough for school, year and grade to re-identify a student."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.measures import percent, total, weighted_mean
from cartilha.functions.scores import literacy_rate, tested_weight
from cartilha.operators.frames import alias_columns

MIN_GROUP_SIZE = 10
GROUP_KEY = ["ano", "id_municipio", "id_escola", "serie"]


def reidentification_risk(
    students: DataFrame, min_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Count the groups smaller than ``min_size`` and their students, per year and municipality.

    Group sizes use distinct student IDs, so duplicate rows cannot make a small group look safe.
    """
    is_small_group = F.col("size") < min_size
    return (
        students.filter(F.col("id_aluno").isNotNull())
        .groupBy(*GROUP_KEY)
        .agg(F.count_distinct("id_aluno").alias("size"))
        .groupBy("ano", "id_municipio")
        .agg(
            *alias_columns(
                group_count=F.count("*"),
                small_groups=F.count_if(is_small_group),
                students=F.sum("size"),
                exposed_students=total("size", where=is_small_group),
                smallest_group=F.min("size"),
                exposed_pct=percent(total("size", where=is_small_group), F.sum("size")),
            )
        )
    )


def aggregate_by_school(
    students: DataFrame, min_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Aggregate results by school, year and grade.

    Metrics are suppressed for groups with fewer than ``min_size`` tested students.
    """
    tested_count = F.count_distinct(F.when(F.col("aluno_valido"), F.col("id_aluno")))
    meets_min_size = tested_count >= min_size
    return (
        students.dropna(subset=GROUP_KEY)
        .groupBy(*GROUP_KEY)
        .agg(
            *alias_columns(
                tested=tested_count,
                suppressed=~meets_min_size,
                literacy_rate=F.when(meets_min_size, literacy_rate()),
                mean_score=F.when(
                    meets_min_size, weighted_mean("proficiencia", tested_weight())
                ),
            )
        )
    )
