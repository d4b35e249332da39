"""Split raw student rows into approved and quarantine tables, with row count reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.domain import SCORE_RANGE
from cartilha.errors import CheckFailed
from cartilha.functions.codes import first_match
from cartilha.functions.scores import flag_contradicts_score
from cartilha.operators.duplicates import flag_duplicate_keys
from cartilha.operators.frames import count_rows_by_table
from cartilha.operators.joins import look_up
from cartilha.session import run_concurrently
from cartilha.sources.lake import SILVER, Lake
from cartilha.sources.schemas import STUDENT_KEY
from cartilha.sources.scratch import materialize, temporary

APPROVED = "approved"
REASON_COLUMN = "motivo_quarentena"
SCREENING_FOLDER = (SILVER, "triagem")


def with_rejection_reason(raw_students: DataFrame, raw_results: DataFrame) -> DataFrame:
    """Add a column with the first rule that each row violates, or null if the row is valid.

    Both joins look up only the invalid keys, which are usually few enough to be broadcast.
    """
    join_keys = ["id_municipio"]
    known_ids = raw_results.select(join_keys).distinct()
    orphan_ids = materialize(
        raw_students.groupBy(join_keys).count().join(known_ids, join_keys, "left_anti")
    )
    joined_df = look_up(
        raw_students,
        orphan_ids.select(*join_keys, F.lit(True).alias("_unknown")),
        join_keys,
    )
    flagged_df = flag_duplicate_keys(
        joined_df, STUDENT_KEY, "_repeated", keys=raw_students
    )
    reason = first_match(
        {
            "missing_id": F.col("id_aluno").isNull() | F.col("id_municipio").isNull(),
            "unknown_municipality": F.col("_unknown"),
            "score_out_of_range": ~F.col("proficiencia").between(*SCORE_RANGE),
            "flag_mismatch": flag_contradicts_score(),
            "repeated_key": F.col("_repeated"),
        }
    )
    return flagged_df.select(*raw_students.columns, reason.alias(REASON_COLUMN))


def screen_students(
    raw_students: DataFrame, raw_results: DataFrame, lake: Lake
) -> DataFrame:
    """Overwrite the approved and quarantine tables, and return row counts by year and outcome.

    Raises ``CheckFailed`` if the written row counts do not add up to the input row count.
    """
    with temporary(
        with_rejection_reason(raw_students, raw_results), REASON_COLUMN
    ) as flagged_df:
        valid_df = flagged_df.filter(F.col(REASON_COLUMN).isNull()).drop(REASON_COLUMN)
        invalid_df = flagged_df.filter(F.col(REASON_COLUMN).isNotNull()).withColumn(
            "origem", F.lit("alunos")
        )
        approved, quarantined = run_concurrently(
            lake.spark,
            lambda: lake.save(valid_df, *SCREENING_FOLDER, "alunos_aprovados"),
            lambda: lake.save(invalid_df, *SCREENING_FOLDER, "alunos_quarentena"),
        )

    counts = count_rows_by_table(
        {"input": raw_students, APPROVED: approved, "quarantined": quarantined}
    )
    if counts["input"] != counts[APPROVED] + counts["quarantined"]:
        raise CheckFailed(f"Screening did not conserve the student rows: {counts}")

    outcomes = approved.select("ano", F.lit(APPROVED).alias("outcome")).unionByName(
        quarantined.select("ano", F.col(REASON_COLUMN).alias("outcome"))
    )
    return outcomes.groupBy("ano", "outcome").agg(F.count("*").alias("row_count"))
