import json
from pathlib import Path

import pytest

from cartilha.plans.gold.tables import GOLD_TABLES, INDICATOR
from cartilha.plans.silver.tables import STUDENTS
from cartilha.plans.workflow import chain, queries
from cartilha.plans.workflow.chain import FAILED, SKIPPED, SUCCEEDED, Workflow
from cartilha.sources.lake import BRONZE, GOLD
from cartilha.sources.readers import FolderSource
from tests.builders import TOWN, result, build_valid_tables, student
from tests.comparison import collect_sorted


def recorded_statuses(lake) -> list[str]:
    record_paths = sorted(Path(lake.path("workflow")).glob("*/*.json"))
    return [json.loads(path.read_text())["status"] for path in record_paths]


def test_failed_workflow_completes_on_rerun(loaded_lake, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError("the cluster went away")

    workflow = Workflow(loaded_lake, partition_students=True)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(chain, "run_gate", raise_connection_error)
        workflow.run()
    assert not Path(loaded_lake.path(GOLD)).exists()

    assert [len(step.tables) for step in workflow.run()] == [7, 8, 0, 4]
    assert (
        recorded_statuses(loaded_lake)
        == [SUCCEEDED] * 2 + [FAILED, SKIPPED] + [SUCCEEDED] * 4
    )
    assert loaded_lake.read(STUDENTS).count() == 18
    for table in GOLD_TABLES:
        catalog_df = loaded_lake.catalog(GOLD).table(table.name)
        assert collect_sorted(catalog_df, *table.schema.names) == collect_sorted(
            loaded_lake.read(table)
        )
        assert not {"id_aluno", "id_escola"} & set(catalog_df.columns)
        assert Path(loaded_lake.path_of(table), "ano=2024").is_dir()


def test_recovery_quarantines_invalid_rows_and_passes_quality_gate(
    spark, lake, make_data
):
    tables = build_valid_tables()
    tables["municipios"] += [result(TOWN), result("350"), result(None)]
    tables["alunos"] += [student("wrong", 700.0, alfabetizado="1")]
    queries.lake_workflow_recovery(spark, make_data(**tables), lake)

    assert (
        recorded_statuses(lake) == [SUCCEEDED] * 2 + [FAILED, SKIPPED] + [SUCCEEDED] * 4
    )
    first_report, second_report = sorted(
        Path(lake.path("quality", "reports")).glob("*.md")
    )
    assert (
        "REPROVADA" in first_report.read_text()
        and "APROVADA" in second_report.read_text()
    )
    assert (lake.read(STUDENTS).count(), lake.read(INDICATOR).count()) == (18, 5)

    rejected = FolderSource(spark, lake.path(BRONZE, "rejected"))
    assert collect_sorted(rejected.table("alunos"), "id_aluno") == [("wrong",)]
    assert collect_sorted(
        rejected.table("municipios"), "id_municipio", "motivo_quarentena"
    ) == [
        (None, "unknown_state"),
        ("350", "wrong_length"),
        (TOWN, "repeated_key"),
        (TOWN, "repeated_key"),
    ]
