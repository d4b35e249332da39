"""Column expressions for student scores and the literacy cutoff."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartilha.domain import (
    LEVEL_COLUMNS,
    LEVEL_YEARS,
    LITERACY_CUTOFF,
    NEAR_CUTOFF_MARGIN,
)
from cartilha.functions.codes import first_match
from cartilha.functions.measures import weighted_percent

# Score bands around the cutoff and their inclusive lower bounds, in descending order.
SCORE_BANDS = {
    "muito_acima": LITERACY_CUTOFF + NEAR_CUTOFF_MARGIN,
    "proximo_acima": LITERACY_CUTOFF,
    "proximo_abaixo": LITERACY_CUTOFF - NEAR_CUTOFF_MARGIN,
    "muito_abaixo": float("-inf"),
}


def score_band(score: Column) -> Column:
    """Return the score's band. A null score is classified as not assessed rather than low."""
    conditions = {
        band: score >= lower_bound for band, lower_bound in SCORE_BANDS.items()
    }
    return first_match(conditions, otherwise="nao_avaliado")


def meets_cutoff() -> Column:
    return F.col("proficiencia") >= LITERACY_CUTOFF


def is_just_below_cutoff() -> Column:
    return (
        F.col("proficiencia") >= LITERACY_CUTOFF - NEAR_CUTOFF_MARGIN
    ) & ~meets_cutoff()


def is_false_positive_literacy_flag() -> Column:
    """Match bronze student rows flagged as literate despite scoring below the cutoff."""
    return ~meets_cutoff() & (F.col("alfabetizado") == "1")


def is_false_negative_literacy_flag() -> Column:
    """Match bronze student rows flagged as not literate despite scoring at or above the cutoff."""
    return meets_cutoff() & (F.col("alfabetizado") == "0")


def flag_contradicts_score() -> Column:
    return is_false_positive_literacy_flag() | is_false_negative_literacy_flag()


def is_tested() -> Column:
    """Match silver student rows that count towards a rate: valid, with a positive weight."""
    return F.col("aluno_valido") & (F.col("peso_aluno") > 0)


def tested_weight() -> Column:
    return F.when(is_tested(), F.col("peso_aluno"))


def literacy_rate() -> Column:
    """Compute the official weighted literacy rate over silver student rows.

    The source flags absent students as not literate, so only tested students are included.
    """
    return weighted_percent(F.col("alfabetizado"), tested_weight())


def has_levels() -> Column:
    """Check whether a published result has any non-null proficiency level column."""
    return F.coalesce(*LEVEL_COLUMNS).isNotNull()


def has_all_levels() -> Column:
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in LEVEL_COLUMNS))


def has_level_year_mismatch() -> Column:
    """Match silver results whose level distribution is missing or unexpected for their year."""
    return F.col("ano").isin(*LEVEL_YEARS) != F.col("tem_distribuicao_nivel")
