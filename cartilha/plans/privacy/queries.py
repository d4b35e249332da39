"""Entry points that run the privacy jobs on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.plans.privacy import small_groups
from cartilha.plans.privacy.classification import (
    STUDENT_COLUMN_SENSITIVITY,
    Sensitivity,
    publish_students,
    get_release_folder,
)
from cartilha.plans.silver.refinery import Refinery
from cartilha.sources.lake import Lake
from cartilha.sources.readers import FolderSource


def public_student_projection(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Save the student table with only the columns classified as public."""
    lake = lake or Lake.scratch(spark)
    students = FolderSource(spark, data_dir).table("alunos")
    return publish_students(students, lake, Sensitivity.PUBLIC)


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the re-identification risk from small student groups in each municipality."""
    return small_groups.reidentification_risk(
        Refinery.of(spark, data_dir).students(located=False)
    )


def school_aggregate_release(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Save school-level aggregates, suppressing the metrics of small groups."""
    lake = lake or Lake.scratch(spark)
    students = Refinery.of(spark, data_dir).students(located=False)
    folder = get_release_folder(STUDENT_COLUMN_SENSITIVITY["id_escola"])
    return lake.save(small_groups.aggregate_by_school(students), folder, "escolas")
