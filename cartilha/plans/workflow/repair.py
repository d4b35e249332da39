"""Reload raw tables, quarantining the rows that fail the quality gate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.domain import MUNICIPALITY_ID_LENGTH
from cartilha.functions.codes import first_match
from cartilha.functions.scores import flag_contradicts_score
from cartilha.operators.duplicates import flag_duplicate_keys
from cartilha.plans.bronze.ingest import read_for_reload
from cartilha.session import run_concurrently
from cartilha.sources.lake import BRONZE, Lake
from cartilha.sources.readers import Source
from cartilha.sources.schemas import NETWORK_RESULT_KEY
from cartilha.sources.states import with_territory

QUARANTINE_REASON_COLUMN = "motivo_quarentena"


def flag_invalid_results(raw_results_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Add the reason each result would fail the quality gate, or null if it is valid.

    All rows with a duplicate key are flagged, since there is no way to tell which one is correct.
    """
    flagged_df = flag_duplicate_keys(raw_results_df, NETWORK_RESULT_KEY, "_repeated")
    reason = first_match(
        {
            "wrong_length": F.length("id_municipio") != MUNICIPALITY_ID_LENGTH,
            "unknown_state": F.col("sigla_uf").isNull(),
            "repeated_key": F.col("_repeated"),
        }
    )
    return with_territory(flagged_df, states_df).select(
        *raw_results_df.columns, reason.alias(QUARANTINE_REASON_COLUMN)
    )


def flag_invalid_students(raw_students_df: DataFrame) -> DataFrame:
    """Add the reason each student row would fail the quality gate, or null if it is valid."""
    return raw_students_df.withColumn(
        QUARANTINE_REASON_COLUMN,
        first_match({"flag_mismatch": flag_contradicts_score()}),
    )


def reload_valid_rows(source: Source, lake: Lake, states_df: DataFrame) -> None:
    """Overwrite the raw result and student tables with the source's valid rows.

    Invalid rows are written to ``bronze/rejected`` with their quarantine reason.
    """
    students_df, results_df = (
        read_for_reload(source, name, lake.path(BRONZE, name))
        for name in ("alunos", "municipios")
    )

    def reload_table(table_name: str, flagged_df: DataFrame) -> None:
        is_valid = F.col(QUARANTINE_REASON_COLUMN).isNull()
        run_concurrently(
            lake.spark,
            lambda: lake.save(
                flagged_df.filter(is_valid).drop(QUARANTINE_REASON_COLUMN),
                BRONZE,
                table_name,
            ),
            lambda: lake.save(
                flagged_df.filter(~is_valid), BRONZE, "rejected", table_name
            ),
        )

    run_concurrently(
        lake.spark,
        lambda: reload_table("alunos", flag_invalid_students(students_df)),
        lambda: reload_table("municipios", flag_invalid_results(results_df, states_df)),
    )
