"""Test queries on small synthetic datasets against hand-calculated results.

Each example includes a tie, a null or a boundary value.
"""

import json
import math
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from pathlib import Path
from typing import NamedTuple

import pytest

from cartilha.domain import LEVEL_COLUMNS
from cartilha.registry import QUERIES
from tests.builders import NORTHERN_MUNICIPALITY_ID as NORTH
from tests.builders import OTHER_TOWN as B
from tests.builders import THIRD_TOWN as C
from tests.builders import TOWN as A
from tests.builders import event, message, result, student, target, write_tables
from tests.comparison import sort_nulls_first, collect_sorted

UNKNOWN_STATE_MUNICIPALITY_ID = "9900001"


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    expected: list[tuple]
    where: str = "true"


def results_for_both_years(
    municipality_id: str, rate_2023: float | None, rate_2024: float | None
) -> list[dict]:
    return [
        result(municipality_id, rate_2023, 2023),
        result(municipality_id, rate_2024, 2024),
    ]


def result_at_level(municipality_id: str, level: int, **overrides) -> dict:
    shares = {column: 100.0 * (n == level) for n, column in enumerate(LEVEL_COLUMNS)}
    return result(municipality_id) | shares | overrides


def revision_message(
    message_id: int,
    year: int,
    vintage: int,
    target_rate: float | None,
    received: int = 0,
) -> dict:
    fields = {
        "id_municipio": A,
        "rede": "Municipal",
        "safra": vintage,
        "ano_meta": year,
    }
    return message(message_id, json.dumps(fields | {"meta": target_rate}), received)


# Among tested students, the weighted literacy rate is 75% and the weighted mean score is 775.
SAMPLE_STUDENTS = [
    student(1, 800.0, peso_aluno=3.0),
    student(2, 700.0),
    student(3, None),
]

EXAMPLES = {
    "attainment_by_region": Example(
        {
            "municipios": [result(A, 60.0), result(B, 59.5), result(C, None)]
            + [
                result(UNKNOWN_STATE_MUNICIPALITY_ID, 70.0),
                result(NORTH),
                result(A, 0.0, rede="2"),
            ],
            "metas_municipios": list(
                map(target, (A, B, C, UNKNOWN_STATE_MUNICIPALITY_ID, NORTH))
            )
            + [target(NORTH, None, 2024)],
        },
        [(None, 1, 1, 100.0, 70.0, 10.0), ("Sudeste", 3, 1, 33.3, 59.8, -0.3)],
    ),
    "score_band_distribution": Example(
        {
            "alunos": [
                student(1, x)
                for x in (692.5, 693.0, 742.5, 743.0, 743.0, 793.0, 1200.0)
            ]
            + [student(2, proficiencia=None), student(3, None), student(4, ano=2023)]
        },
        [
            ("muito_abaixo", 1, 12.5, 692.5),
            ("proximo_abaixo", 2, 25.0, 717.8),
            ("proximo_acima", 2, 25.0, 743.0),
            ("muito_acima", 2, 25.0, 996.5),
            ("nao_avaliado", 1, 12.5, None),
        ],
    ),
    "quarantine_by_reason": Example(
        {
            "municipios": [
                *map(result, (A, B, B, UNKNOWN_STATE_MUNICIPALITY_ID, None)),
                result(C, ano=None),
            ]
            + [result(B, ano=2023), result(C)],
            "metas_municipios": [target(A, None), target(C), target(B, rede="Pública")],
        },
        [
            ("municipio ausente da tabela de metas", 4, 2, 1),
            ("municipio consta na tabela, meta do ano e nula", 2, 2, 1),
        ],
    ),
    "state_rate_change": Example(
        {
            "municipios": [
                *results_for_both_years(A, 50.04, 50.16),
                *results_for_both_years(NORTH, None, 40.0),
            ]
            + [
                *results_for_both_years(UNKNOWN_STATE_MUNICIPALITY_ID, 1.0, 2.0),
                result("2900001"),
            ]
        },
        [("RO", None, 40.0, None), ("SP", 50.0, 50.2, 0.1)],
    ),
    "stagnant_municipalities": Example(
        {
            "municipios": [
                *results_for_both_years(A, 60.0, 60.0),
                *results_for_both_years(B, 60.0, 60.25),
            ]
            + [
                *results_for_both_years(C, None, 1.0),
                *results_for_both_years(UNKNOWN_STATE_MUNICIPALITY_ID, 50.0, 30.0),
            ]
            + [result(UNKNOWN_STATE_MUNICIPALITY_ID, 50.0)],
            "metas_municipios": [target(A, 60.0), target(A, 10.0)],
        },
        [
            (A, "SP", 60.0, 60.0, 0.0, 60.0, False),
            (UNKNOWN_STATE_MUNICIPALITY_ID, None, 50.0, 40.0, -10.0, None, None),
        ],
    ),
    "network_progress": Example(
        {
            "municipios": [
                *results_for_both_years(A, 50.0, 50.0),
                *results_for_both_years(B, 50.0, 48.0),
            ]
            + [
                *results_for_both_years(C, 50.0, 60.0),
                *results_for_both_years("3500004", 50.0, 54.0),
                result(NORTH),
            ]
        },
        [("SP", "3", 4, 2, 1, 3.0, 2.0)],
    ),
    "gap_ranking_by_state": Example(
        {
            "municipios": [
                result(f"350000{n}", rate)
                for n, rate in enumerate(
                    [50.0, 50.0, 50.0, 50.0, 50.0, 40.0, 60.0, None]
                )
            ],
            "metas_municipios": [target(f"350000{n}") for n in range(8)],
        },
        [("SP", 1, "3500005", 40.0, 60.0, -20.0, 6)]
        + [("SP", 2 + n, f"350000{n}", 50.0, 60.0, -10.0, 6) for n in range(4)],
    ),
    "pace_to_final_target": Example(
        {
            "municipios": [
                *results_for_both_years(A, 46.0, 48.0),
                *results_for_both_years(B, 47.0, 48.0),
            ]
            + [
                result(C, 48.0),
                result(NORTH, 60.0),
                result(UNKNOWN_STATE_MUNICIPALITY_ID),
            ],
            "metas_municipios": list(map(target, (A, B, C, NORTH))),
        },
        [
            (A, 48.0, 60.0, 2.0, 2.0, "on_pace"),
            (B, 48.0, 60.0, 2.0, 1.0, "behind"),
            (C, 48.0, 60.0, 2.0, None, "unknown"),
            (NORTH, 60.0, 60.0, 0.0, None, "reached"),
        ],
    ),
    "verdicts_turned_by_revision": Example(
        {
            "municipios": [
                result(municipality_id, 55.0) for municipality_id in (A, B, C)
            ],
            "metas_municipios": list(map(target, (A, B, C)))
            + [target(A, 55.0, 2024), target(B, 56.0, 2024), target(C, None, 2024)],
        },
        [(A, 55.0, 60.0, 55.0, False, True), (C, 55.0, 60.0, None, False, None)],
    ),
    "indicator_from_students": Example(
        {
            "alunos": SAMPLE_STUDENTS
            + [student(4, 600.0, id_municipio=NORTH, rede="2"), student(5, rede="4")]
            + [
                student(6, id_municipio=B, peso_aluno=0.0),
                student(7, id_municipio=UNKNOWN_STATE_MUNICIPALITY_ID),
            ]
        },
        [
            (2024, "municipio", A, 3, 2, 75.0, 775.0),
            (2024, "municipio", B, 1, 1, None, None),
            (2024, "municipio", NORTH, 1, 1, 0.0, 600.0),
            (2024, "uf", "SP", 4, 3, 75.0, 775.0),
            (2024, "uf", "RO", 1, 1, 0.0, 600.0),
            (2024, "regiao", "Sudeste", 4, 3, 75.0, 775.0),
            (2024, "regiao", "Norte", 1, 1, 0.0, 600.0),
            (2024, "brasil", "BR", 5, 4, 60.0, 740.0),
        ],
    ),
    "published_vs_recomputed": Example(
        {
            "alunos": [
                *SAMPLE_STUDENTS,
                student(4, id_municipio=B),
                student(5, id_municipio=C),
            ],
            "municipios": [
                result(A, 76.0),
                result(B, 98.5),
                result(C, None),
                result(NORTH),
            ],
        },
        [
            (2024, A, 76.0, 75.0, 1.0, "agrees"),
            (2024, B, 98.5, 100.0, -1.5, "differs"),
            (2024, C, None, 100.0, None, "students_only"),
            (2024, NORTH, 60.0, None, None, "published_only"),
        ],
    ),
    "state_rate_reconciliation": Example(
        {
            "alunos": [
                *SAMPLE_STUDENTS,
                student(4, rede="4"),
                student(5, id_municipio=NORTH, rede="2"),
            ],
            "alfabetizacao": [
                result(rate=74.0, sigla_uf=x, rede="5") for x in ("SP", "BA", None)
            ],
        },
        [
            (2024, "SP", 74.0, 75.0, -1.0, "agrees"),
            (2024, "BA", 74.0, None, None, "published_only"),
            (2024, "RO", None, 100.0, None, "students_only"),
        ],
    ),
    "participation_by_network": Example(
        {
            "alunos": SAMPLE_STUDENTS
            + [student(4, preenchimento_caderno="0"), student(5, presenca=None)]
            + [student(6, presenca="S", ano=None, id_municipio=None, rede=None)]
        },
        [
            (2024, "SP", "3", 5, 2, 1, 1, 1, 40.0),
            (None, None, None, 1, 0, 0, 0, 1, 0.0),
        ],
    ),
    "near_cut_students": Example(
        {
            "alunos": [
                student(1, 743.0),
                student(2, 693.0, peso_aluno=2.0),
                student(3, 741.0),
            ]
            + [
                student(4, 692.5),
                student(5, 700.0, peso_aluno=0.0),
                student(6, id_municipio=B),
            ]
        },
        [
            (2024, A, 4, 2, 20.0, 60.0, 80.0, 34.0),
            (2024, B, 1, 0, 100.0, 0.0, 100.0, None),
        ],
    ),
    "student_band_transitions": Example(
        {
            "alunos": [student(n, 700.0, ano=2023) for n in (1, 2, 3, 4, 5, None)]
            + [
                student(1, 743.0),
                student(1, 600.0),
                student(2, 751.0),
                student(3, None),
            ]
            + [student(4, 693.0), student(None)]
        },
        [
            ("proximo_abaixo", "proximo_acima", 2, 50.0, 47.0),
            ("proximo_abaixo", "nao_avaliado", 1, 25.0, None),
            ("proximo_abaixo", "proximo_abaixo", 1, 25.0, -7.0),
        ],
    ),
    "level_distribution_by_state": Example(
        {
            "alunos": [*SAMPLE_STUDENTS, student(4), student(5, id_municipio=B)],
            "municipios": [
                result_at_level(A, 0),
                result_at_level(B, 8),
                result_at_level(C, 4),
            ]
            + [result_at_level(A, 4, proporcao_aluno_nivel_1=None)],
        },
        [("SP", 0, 2, 75.0, 75.0), ("SP", 8, 2, 25.0, 100.0)]
        + [("SP", level, 2, 0.0, 75.0) for level in range(1, 8)],
    ),
    "gold_municipal_indicator": Example(
        {
            "municipios": [result(A, 50.0), result(A, 70.0, serie="3"), result(A, None)]
            + [
                result(None),
                result(UNKNOWN_STATE_MUNICIPALITY_ID, None, 2023, rede="9"),
            ],
            "metas_municipios": [
                target(A, None),
                target(UNKNOWN_STATE_MUNICIPALITY_ID),
            ],
        },
        [
            (2024, A, "3", "Municipal", "SP", "Sudeste", 3, 60.0, 745.0, True, True),
            (
                2023,
                UNKNOWN_STATE_MUNICIPALITY_ID,
                "9",
                None,
                None,
                None,
                1,
                None,
                745.0,
                False,
                False,
            ),
        ],
    ),
    "gold_gap_by_level": Example(
        {
            "municipios": [
                *results_for_both_years(A, 10.0, 50.0),
                result(A, 70.0),
                result(B),
                result(C),
            ],
            "metas_municipios": [target(A), target(B), target(B, None, 2024)],
            "alfabetizacao": [result(rate=None, sigla_uf="SP", rede="5")],
            "metas_uf": [target(sigla_uf="SP", rede="Pública")],
            "metas_brasil": [target(ano=2024, rede="Pública")],
        },
        [
            ("municipio", A, 2023, 10.0, None, None, None, "ano_base"),
            ("municipio", A, 2024, 60.0, 60.0, 0.0, True, "comparavel"),
            ("municipio", B, 2024, 60.0, None, None, None, "meta_nao_publicada"),
            ("municipio", C, 2024, 60.0, None, None, None, "ente_sem_meta"),
            ("uf", "SP", 2024, None, 60.0, None, None, "comparavel"),
            ("brasil", "BR", 2024, 50.0, 60.0, -10.0, False, "comparavel"),
        ],
    ),
    "gold_features": Example(
        {
            "municipios": [
                *results_for_both_years(A, 40.0, 60.0),
                result(UNKNOWN_STATE_MUNICIPALITY_ID, ano=2030),
            ],
            "alunos": [
                *SAMPLE_STUDENTS,
                student(4, None, id_escola=None),
                student(5, rede="2"),
            ],
            "metas_municipios": [
                target(A, meta_alfabetizacao_2025=65.0),
                target(UNKNOWN_STATE_MUNICIPALITY_ID),
            ],
        },
        [
            (A, 2023, "Sudeste", 40.0, 745.0, None, 0, 0, None, None, 60.0),
            (A, 2024, "Sudeste", 60.0, 745.0, 40.0, 4, 1, 50.0, 50.0, 65.0),
            (
                UNKNOWN_STATE_MUNICIPALITY_ID,
                2030,
                None,
                60.0,
                745.0,
                None,
                0,
                0,
                None,
                None,
                None,
            ),
        ],
    ),
    "gold_state_dispersion": Example(
        {
            "municipios": [
                *results_for_both_years(A, 50.0, 40.0),
                *results_for_both_years(B, 50.0, 60.0),
            ]
            + [
                *results_for_both_years(NORTH, None, 50.0),
                result(UNKNOWN_STATE_MUNICIPALITY_ID, 0.0),
            ]
        },
        [
            (2023, "SP", 2, 50.0, 50.0, 50.0, 0.0, 0.0, None),
            (2023, "BR", 2, 50.0, 50.0, 50.0, 0.0, 0.0, None),
            (2024, "SP", 2, 50.0, 40.0, 60.0, 20.0, math.sqrt(200), math.sqrt(200)),
            (2024, "RO", 1, 50.0, 50.0, 50.0, 0.0, None, None),
            (2024, "BR", 3, 50.0, 40.0, 60.0, 20.0, 10.0, 10.0),
        ],
    ),
    "table_inventory": Example(
        {
            "alunos": [student(None, None)] * 3
            + [student("a"), student("A"), student("a", 1.0)]
        },
        [
            ("alunos", 6, 12, 2, 2),
            ("dicionario", 0, 4, 0, None),
            ("municipios", 0, 15, 0, 0),
        ],
        "table_name IN ('alunos', 'dicionario', 'municipios')",
    ),
    "null_profile": Example(
        {"alunos": [student(1, rede=network) for network in (None, "", " ", "N/D")]},
        [("alunos", "rede", 4, 1, 25.0), ("municipios", "rede", 0, 0, None)],
        "table_name IN ('alunos', 'municipios') AND column_name = 'rede'",
    ),
    "code_value_profile": Example(
        {
            "municipios": [
                result(rede=network) for network in ("3", "3", "3", " 3", None)
            ]
        },
        [
            ("municipios", "ano", "2024", 5, 100.0),
            ("municipios", "rede", "3", 3, 75.0),
            ("municipios", "rede", " 3", 1, 25.0),
        ],
    ),
    "revised_targets": Example(
        {
            "metas_municipios": [
                target(A),
                target(A, ano=2024, meta_alfabetizacao_2026=70.0),
            ]
            + [target(A, None, 2025)],
            "metas_brasil": [
                target(ano=None, rede=None, meta_alfabetizacao_2030=rate)
                for rate in (1.0, 2.0)
            ],
        },
        [
            ("municipio", A, "Municipal", 2026, 2, 60.0, 70.0, 2023, 2024),
            ("brasil", None, None, 2030, 2, 1.0, 2.0, None, None),
        ],
    ),
    "dictionary_decode": Example(
        {
            "municipios": [result(), result(serie=None)],
            "dicionario": [
                {
                    "id_tabela": "municipio",
                    "nome_coluna": column,
                    "chave": code,
                    "valor": label,
                }
                for column, code, label in [
                    ("rede", "3", "a"),
                    ("rede", "3", "Z"),
                    ("serie", "02", "second"),
                    ("serie", "2", None),
                ]
            ],
        },
        [
            ("municipio", "rede", "3", "Z", 2, "decoded"),
            ("municipio", "serie", "02", "second", 0, "unused"),
            ("municipio", "serie", "2", None, 1, "unlisted"),
        ],
    ),
    "uncovered_entities": Example(
        {
            "municipios": list(map(result, (A, B, B, None))),
            "metas_municipios": [target(A, None), target(C)],
            "metas_uf": [target(sigla_uf="SP")],
        },
        [
            ("municipio", B, "target"),
            ("municipio", C, "result"),
            ("uf", "SP", "result"),
        ],
    ),
    "orphan_municipalities": Example(
        {
            "municipios": [result(A, rede="0"), result(None)],
            "alunos": [
                student(1, id_municipio=f" {A}", ano=year)
                for year in (2023, None, 2024)
            ]
            + [student(2), student(3, id_municipio=None)],
            "metas_municipios": [target(B, ano=None)],
        },
        [("alunos", f" {A}", 3, 2023, 2024), ("metas_municipios", B, 1, None, None)],
    ),
    "malformed_identifiers": Example(
        {
            "municipios": list(
                map(
                    result, (A, None, "", "", "35😀0001", UNKNOWN_STATE_MUNICIPALITY_ID)
                )
            )
        },
        [
            ("municipios", None, "missing", 1),
            ("municipios", "", "wrong_length", 2),
            ("municipios", "35😀0001", "not_digits", 1),
            ("municipios", UNKNOWN_STATE_MUNICIPALITY_ID, "unknown_state", 1),
        ],
    ),
    "duplicate_key_groups": Example(
        {
            "municipios": [result(), result(), result(serie="3"), result(rede="2")],
            "alunos": [student(None, None)] * 2 + [student(1), student(1, ano=2023)],
        },
        [
            ("municipios", 2024, A, "3", 3, 2, True),
            ("alunos", 2024, None, None, 2, 1, False),
        ],
    ),
    "cut_score_coherence": Example(
        {
            "alunos": [
                student(1, 743.0, alfabetizado="0"),
                student(2, 742.75, alfabetizado="1"),
            ]
            + [
                student(3, 743.0),
                student(4, None),
                student(5, ano=None, alfabetizado=None),
            ]
        },
        [(2024, "SP", 3, 1, 1, 0, False), (None, "SP", 1, 0, 0, 1, True)],
    ),
    "refining_losses": Example(
        {
            "alunos": [
                student(1, rede="3.0"),
                student(2, rede=None, id_municipio=UNKNOWN_STATE_MUNICIPALITY_ID),
            ],
            "metas_uf": [
                target(nivel_alfabetizacao=level) for level in (" 3", "N/D", None)
            ],
        },
        [
            ("alunos", "rede", "rede_nome", 1, 1),
            ("alunos", "id_municipio", "regiao", 2, 1),
            ("metas_uf", "rede", "rede_codigo", 3, 0),
            ("metas_uf", "nivel_alfabetizacao", "nivel_alfabetizacao", 2, 1),
        ],
        "filled_values > 0",
    ),
    "reidentification_risk": Example(
        {
            "alunos": [*map(student, range(10)), student(None, id_escola="002")]
            + [student(n % 9, id_escola="003") for n in range(30)]
            + [student(1, id_escola=None)]
        },
        [(2024, A, 3, 2, 20, 10, 1, 50.0)],
    ),
    "stream_target_revisions": Example(
        {
            "metas_municipios": [target(A, ano=2024)],
            "mensagens_metas": [
                revision_message(1, 2024, 2023, 99.0),
                revision_message(2, 2025, 2025, None),
            ]
            + [
                revision_message(3, 2026, 2024, 30.0, 1),
                revision_message(4, 2026, 2024, 20.0, 1),
            ]
            + [revision_message(5, 2026, 2024, 40.0, 0)],
        },
        [
            (A, 2024, 2024, 60.0, None),
            (A, 2025, 2025, None, 2),
            (A, 2026, 2024, 20.0, 4),
        ],
        "ano_meta <= 2026",
    ),
    "stream_feed_monitor": Example(
        {
            "eventos_indicador": [
                event(1, result(), 0, 1),
                event(2, result(None), 0.5, 2),
            ]
            * 2
            + [event(3, result(), 1, received=0.5, operacao="delete")]
        },
        [
            (date(2025, 3, 1), None, 2, 1, 0, 1, 1, 129_600.0),
            (date(2025, 3, 2), None, 1, 0, 1, 0, 0, -43_200.0),
        ],
    ),
    "correction_compaction": Example(
        {
            "alunos": [student(1), student(1), student(2), student(3, 700.0)],
            "eventos_aluno": [event(1, student(1, 800.0), 5)]
            + [event(2, student(2), 5, operacao="delete")]
            + [event(3, student(2), 4, received=92), event(4, student(4, 600.0), 92)],
        },
        [(phase, 2024, 2, 1, 750.0) for phase in (1, 2)]
        + [(phase, 2024, 3, 2, 700.0) for phase in (3, 4)],
    ),
}


def run(spark, name: str, folder: Path) -> list[tuple]:
    result_df = QUERIES[name](spark, write_tables(folder, **EXAMPLES[name].tables))
    return collect_sorted(result_df.filter(EXAMPLES[name].where).drop("stored_bytes"))


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected examples concurrently, since each uses only one core."""
    selected = [item for item in request.session.items if item.module is request.module]
    names = [item.callspec.params["name"] for item in selected]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run, spark, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == list(
        map(pytest.approx, sort_nulls_first(EXAMPLES[name].expected))
    )
