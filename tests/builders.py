"""Builders for synthetic raw rows and tables. Rows are valid unless a test overrides a field."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cartilha.domain import LEVEL_COLUMNS, STATES
from cartilha.sources import schemas
from cartilha.sources.schemas import DOUBLE, INT, TEXT, schema

TOWN = "3500001"
OTHER_TOWN = "3500002"
THIRD_TOWN = "3500003"
NORTHERN_MUNICIPALITY_ID = "1100001"
TARGET_YEARS = range(2024, 2031)
FIRST_DAY = datetime(2025, 3, 1)


def _build_target_schema(*entity_columns: str):
    return schema(
        ano=INT,
        **dict.fromkeys(entity_columns, TEXT),
        rede=TEXT,
        taxa_alfabetizacao=DOUBLE,
        **{f"meta_alfabetizacao_{year}": DOUBLE for year in TARGET_YEARS},
        nivel_alfabetizacao=TEXT,
        percentual_participacao=DOUBLE,
    )


SCHEMAS = {
    "alunos": schemas.RAW_STUDENTS,
    "municipios": schemas.RAW_MUNICIPAL_RESULTS,
    "alfabetizacao": schemas.RAW_STATE_RESULTS,
    "metas_municipios": _build_target_schema("id_municipio"),
    "metas_uf": _build_target_schema("sigla_uf"),
    "metas_brasil": _build_target_schema(),
    "dicionario": schema(id_tabela=TEXT, nome_coluna=TEXT, chave=TEXT, valor=TEXT),
    "estados": schemas.STATE_LOOKUP,
    "municipios_reextracao": schema(
        ano=INT,
        id_municipio=TEXT,
        serie=TEXT,
        rede=DOUBLE,
        taxa_alfabetizacao=TEXT,
        media_portugues=DOUBLE,
        **dict.fromkeys(LEVEL_COLUMNS[:-1], DOUBLE),
        observacao=TEXT,
    ),
    "eventos_indicador": schemas.RESULT_EVENTS,
    "eventos_aluno": schemas.STUDENT_EVENTS,
    "mensagens_metas": schemas.TARGET_MESSAGES,
    "censo_escolar": schemas.SCHOOL_CENSUS,
    "indicadores_sociais": schemas.SOCIAL_INDICATORS,
}


def write_rows(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write raw rows to one Parquet file, with timezone-naive timestamps to match the source."""
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_schema = to_arrow_schema(SCHEMAS[table_name], timestamp_utc=False)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all raw tables to a folder. Omitted tables are empty, except for the state lookup."""
    tables.setdefault(
        "estados", [dict(zip(SCHEMAS["estados"].names, row)) for row in STATES]
    )
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def day(offset: float) -> datetime:
    return FIRST_DAY + timedelta(days=offset)


def student(identifier: object, score: float | None = 750.0, **changes) -> dict:
    """Build a student row, marked as absent if ``score`` is None."""
    took_test = "0" if score is None else "1"
    return {
        "ano": 2024,
        "id_municipio": TOWN,
        "id_escola": "001",
        "id_aluno": None if identifier is None else str(identifier),
        "caderno": "1",
        "serie": "2",
        "rede": "3",
        "presenca": took_test,
        "preenchimento_caderno": took_test,
        "alfabetizado": "1" if score is not None and score >= 743 else "0",
        "proficiencia": score,
        "peso_aluno": None if score is None else 1.0,
    } | changes


def result(
    town: str | None = TOWN,
    rate: float | None = 60.0,
    ano: int | None = 2024,
    **changes,
):
    levels = dict.fromkeys(
        LEVEL_COLUMNS, 100 / len(LEVEL_COLUMNS) if ano == 2024 else None
    )
    key = {"ano": ano, "id_municipio": town, "serie": "2", "rede": "3"}
    return (
        key | {"taxa_alfabetizacao": rate, "media_portugues": 745.0} | levels | changes
    )


def target(
    town: str | None = TOWN,
    goal: float | None = 60.0,
    ano: int | None = 2023,
    **changes,
):
    """Build a published target row with the same literacy target for every year."""
    targets = {f"meta_alfabetizacao_{year}": goal for year in TARGET_YEARS}
    metrics = {"taxa_alfabetizacao": 50.0, "nivel_alfabetizacao": "3"}
    return (
        {"ano": ano, "id_municipio": town, "rede": "Municipal"}
        | targets
        | metrics
        | changes
    )


def event(
    event_id: int, row: dict, published: float, received: float | None = None, **changes
):
    """Build an upsert event for a result or student row. Times are days since 2025-03-01."""
    received = published if received is None else received
    timestamps = {"publicado_em": day(published), "recebido_em": day(received)}
    return row | {"id_evento": event_id, "operacao": "upsert"} | timestamps | changes


def message(message_id: int, body: str | None, received: float = 0) -> dict:
    return {"id_mensagem": message_id, "recebido_em": day(received), "corpo": body}


def build_valid_tables() -> dict[str, list[dict]]:
    """Build two years of data for three municipalities that pass all blocking quality rules."""
    municipality_ids = (TOWN, OTHER_TOWN, NORTHERN_MUNICIPALITY_ID)
    years = (2023, 2024)
    return {
        "alunos": [
            student(
                f"{municipality_id}-{score}",
                score,
                ano=year,
                id_municipio=municipality_id,
            )
            for municipality_id in municipality_ids
            for year in years
            for score in (700.0, 800.0, None)
        ],
        "municipios": [
            result(municipality_id, 50.0, year)
            for municipality_id in municipality_ids
            for year in years
        ],
        "alfabetizacao": [result(ano=year, sigla_uf="SP", rede="5") for year in years],
        "metas_municipios": [
            target(municipality_id, goal)
            for municipality_id, goal in zip(municipality_ids, (40.0, 50.0, 60.0))
        ],
        "metas_uf": [target(sigla_uf="SP", rede="Pública")],
        "metas_brasil": [target(ano=year, rede="Pública") for year in years],
        "dicionario": [
            {"id_tabela": "alunos", "nome_coluna": "rede", "chave": "3", "valor": "M"}
        ],
    }
