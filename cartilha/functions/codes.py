"""Code lookups and classification. Matching is exact, with no trimming or case folding."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartilha.domain import (
    COUNTRY,
    NETWORK_NAMES,
    NETWORKS,
    NETWORKS_WITHOUT_TARGETS,
    STATE_CODE_LENGTH,
)

ALL_YEARS = "all"


def first_match(cases: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the label of the first true condition. Null conditions do not match."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr if otherwise is None else case_expr.otherwise(otherwise)


def decode(column: str, labels: Mapping[str, str]) -> Column:
    """Map each code to its label, returning null for unmapped codes."""
    lookup = F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))
    return F.try_element_at(lookup, F.col(column))


def network_name(code_col: str) -> Column:
    return decode(code_col, NETWORK_NAMES)


def network_description(code_col: str) -> Column:
    return decode(code_col, {network.code: network.description for network in NETWORKS})


def network_code(name_col: str) -> Column:
    """Map a target's network name to its code, which is needed to join targets to results."""
    networks = (
        network for network in NETWORKS if network.code not in NETWORKS_WITHOUT_TARGETS
    )
    return decode(name_col, {network.name: network.code for network in networks})


def state_code(municipality_id_col: str = "id_municipio") -> Column:
    return F.substring(municipality_id_col, 1, STATE_CODE_LENGTH)


def explode_state_and_country() -> Column:
    """Explode each row into two: one for its ``sigla_uf`` and one for the national rollup."""
    return F.explode(F.array("sigla_uf", F.lit(COUNTRY)))


def explode_year_and_all() -> Column:
    """Explode each row into one for its ``ano`` as a string (if not null) and one for 'all'."""
    return F.explode(
        F.array_compact(F.array(F.col("ano").cast("string"), F.lit(ALL_YEARS)))
    )
