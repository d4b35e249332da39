"""Column sensitivity levels, persisted as column metadata in the table schema."""

from collections.abc import Mapping
from enum import IntEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.conversions import quoted
from cartilha.sources.lake import Lake

METADATA_KEY = "sensitivity"


class Sensitivity(IntEnum):
    PUBLIC = 1
    PSEUDONYMOUS = 2
    SENSITIVE = 3


# Sensitivity level of each column in the raw student table.
STUDENT_COLUMN_SENSITIVITY = {
    "ano": Sensitivity.PUBLIC,
    "id_municipio": Sensitivity.PUBLIC,
    "id_escola": Sensitivity.PSEUDONYMOUS,
    "id_aluno": Sensitivity.PSEUDONYMOUS,
    "caderno": Sensitivity.PUBLIC,
    "serie": Sensitivity.PUBLIC,
    "rede": Sensitivity.PUBLIC,
    "presenca": Sensitivity.SENSITIVE,
    "preenchimento_caderno": Sensitivity.PUBLIC,
    "alfabetizado": Sensitivity.SENSITIVE,
    "proficiencia": Sensitivity.SENSITIVE,
    "peso_aluno": Sensitivity.PUBLIC,
}


def select_by_sensitivity(
    df: DataFrame,
    column_levels: Mapping[str, Sensitivity],
    max_sensitivity: Sensitivity,
) -> DataFrame:
    """Select the columns at or below ``max_sensitivity`` and tag each with its level.

    Unclassified columns default to sensitive, so new columns cannot leak by accident.
    """
    resolved_levels = {
        name: column_levels.get(name, Sensitivity.SENSITIVE) for name in df.columns
    }
    return df.select(
        *(
            F.col(quoted(name)).alias(
                name, metadata={METADATA_KEY: sensitivity.name.lower()}
            )
            for name, sensitivity in resolved_levels.items()
            if sensitivity <= max_sensitivity
        )
    )


def get_release_folder(max_sensitivity: Sensitivity) -> str:
    """Return the lake folder for a sensitivity level, so access can be granted per folder."""
    return f"release/{max_sensitivity.name.lower()}"


def publish_students(
    raw_students: DataFrame, lake: Lake, max_sensitivity: Sensitivity
) -> DataFrame:
    """Save the student columns allowed by ``max_sensitivity`` to that level's release folder."""
    release_df = select_by_sensitivity(
        raw_students, STUDENT_COLUMN_SENSITIVITY, max_sensitivity
    )
    return lake.save(release_df, get_release_folder(max_sensitivity), "alunos")
