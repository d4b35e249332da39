"""Literacy assessment constants shared by all layers."""

from typing import NamedTuple

# Minimum score to be classified as literate. Scores within the margin count as near the cutoff.
LITERACY_CUTOFF = 743
NEAR_CUTOFF_MARGIN = 50

# Plausible value ranges as (min, max).
SCORE_RANGE = (0, 1000)
RATE_RANGE = (0, 100)

ASSESSED_GRADE = "2"
REPORT_YEAR = 2024
FIRST_TARGET_YEAR = 2024
FINAL_TARGET_YEAR = 2030

# Share of students at each of the nine proficiency levels, and the years with published shares.
LEVEL_COLUMNS = tuple(f"proporcao_aluno_nivel_{level}" for level in range(9))
LEVEL_YEARS = (2024,)

MUNICIPALITY_ID_LENGTH = 7
STATE_CODE_LENGTH = 2
MUNICIPALITIES_IN_COUNTRY = 5570
COUNTRY = "BR"


class Network(NamedTuple):
    """A school network, referenced by code in results and by name in targets."""

    code: str
    name: str
    description: str


NETWORKS = (
    Network("0", "Total", "Total (Federal, Estadual, Municipal e Privada)"),
    Network("1", "Federal", "Federal"),
    Network("2", "Estadual", "Estadual"),
    Network("3", "Municipal", "Municipal"),
    Network("4", "Privada", "Privada"),
    Network("5", "Pública", "Pública (Estadual e Municipal)"),
    Network("6", "Pública com Federal", "Pública (Federal, Estadual e Municipal)"),
)
NETWORK_NAMES = {network.code: network.name for network in NETWORKS}
STATE_NETWORK = "2"
MUNICIPAL_NETWORK = "3"
PRIVATE_NETWORK = "4"
PUBLIC_NETWORK = "5"
NETWORKS_WITHOUT_TARGETS = ("6",)

# States as (code, abbreviation, region). The code is the municipality ID prefix.
STATES = (
    ("11", "RO", "Norte"),
    ("12", "AC", "Norte"),
    ("13", "AM", "Norte"),
    ("14", "RR", "Norte"),
    ("15", "PA", "Norte"),
    ("16", "AP", "Norte"),
    ("17", "TO", "Norte"),
    ("21", "MA", "Nordeste"),
    ("22", "PI", "Nordeste"),
    ("23", "CE", "Nordeste"),
    ("24", "RN", "Nordeste"),
    ("25", "PB", "Nordeste"),
    ("26", "PE", "Nordeste"),
    ("27", "AL", "Nordeste"),
    ("28", "SE", "Nordeste"),
    ("29", "BA", "Nordeste"),
    ("31", "MG", "Sudeste"),
    ("32", "ES", "Sudeste"),
    ("33", "RJ", "Sudeste"),
    ("35", "SP", "Sudeste"),
    ("41", "PR", "Sul"),
    ("42", "SC", "Sul"),
    ("43", "RS", "Sul"),
    ("50", "MS", "Centro-Oeste"),
    ("51", "MT", "Centro-Oeste"),
    ("52", "GO", "Centro-Oeste"),
    ("53", "DF", "Centro-Oeste"),
)

# Geographic levels.
MUNICIPAL_LEVEL = "municipio"
STATE_LEVEL = "uf"
REGION_LEVEL = "regiao"
NATIONAL_LEVEL = "brasil"

# Statuses describing why a result can or cannot be compared with a target.
BASE_YEAR = "ano_base"
COMPARABLE = "comparavel"
TARGET_UNPUBLISHED = "meta_nao_publicada"
MUNICIPALITY_WITHOUT_TARGET = "municipio_sem_meta"
ENTITY_WITHOUT_TARGET = "ente_sem_meta"

# Statuses that quarantine a result, mapped to the recorded reason.
QUARANTINE_REASONS = {
    TARGET_UNPUBLISHED: "municipio consta na tabela, meta do ano e nula",
    MUNICIPALITY_WITHOUT_TARGET: "municipio ausente da tabela de metas",
}
