import re
from pathlib import Path

import pytest

from cartilha.cli.main import main
from cartilha.plans.gold.features import GRAIN
from cartilha.plans.gold.tables import FEATURES
from cartilha.plans.silver.tables import STUDENTS
from cartilha.registry import QUERIES
from cartilha.sources.lake import BRONZE, SILVER, Lake
from tests.builders import TOWN, event, result, build_valid_tables, student, write_rows
from tests.comparison import collect_sorted


@pytest.fixture
def run(lake):
    def run_command(name: str, *args: object) -> int:
        return main(
            [name, "--lake", lake.root, "--env", lake.environment, *map(str, args)]
        )

    return run_command


def test_each_pipeline_step_runs_standalone(spark, run, lake, sound_data, tmp_path):
    serving_lake = Lake(spark, str(tmp_path / "served"))
    bronze_db, silver_db = map(lake.database, (BRONZE, SILVER))
    database_args = ["--raw-database", bronze_db, "--refined-database", silver_db]
    assert run("ingest", "--source", sound_data, "--keep-history") == 0
    assert run("audit") == 0
    assert run("catalog") == 0
    assert run("silver", "--input", "catalog", "--partition-students") == 0
    assert run("reload", 2024) == 0
    assert run("quality", *database_args, "--reports", tmp_path / "reports") == 0
    assert run("gold", "--from-lake", lake.root, "--lake", serving_lake.root) == 0
    assert run("export", "--all") == 0
    assert (lake.read(STUDENTS).count(), serving_lake.read(FEATURES).count()) == (18, 6)
    assert len(list((tmp_path / "reports").glob("*.md"))) == 1
    assert len(list(Path(lake.path("exports")).glob("*/*.csv"))) == 5

    (tmp_path / "valid.sql").write_text(
        "SELECT count(*) FROM fato_aluno WHERE aluno_valido;"
    )
    assert run("sql", tmp_path / "valid.sql", "--output", tmp_path / "valid") == 0
    assert collect_sorted(spark.read.parquet(str(tmp_path / "valid"))) == [(12,)]

    census_df = spark.sql(
        f"SELECT '{TOWN}' AS id_municipio, 2022 AS ano, 1.5D AS income"
    )
    lake.save(census_df, "census")
    assert (
        run(
            "forecast",
            f"census={lake.path('census')}",
            "--output",
            tmp_path / "forecast",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "forecast")).dropna().count() == 3


def test_quality_gate_failure_exits_nonzero_and_logs_failed_rules(
    run, lake, make_data, caplog
):
    data = make_data(
        **build_valid_tables() | {"alunos": [student(1, 700.0, alfabetizado="1")]}
    )
    assert run("validate", "--fallback", data) == 0
    path_option = f"path={data}/{{table}}.parquet"
    assert run("ingest", "--connector", "parquet", "--option", path_option) == 0
    assert run("quality") == 1
    assert run("workflow") == 1
    assert "Step quality failed. Blocking rules failed: Q5;" in caplog.text
    assert run("repair", "--source", data) == 0
    assert run("quality") == 0


def test_repair_propagates_to_silver_and_gold(run, lake, make_data):
    students = [student("sound"), student("contradictory", 700.0, alfabetizado="1")]
    data = make_data(**build_valid_tables() | {"alunos": students})
    assert [run("ingest", "--source", data), run("silver"), run("quality")] == [0, 0, 1]
    assert [run("repair", "--source", data), run("quality")] == [0, 0]
    assert collect_sorted(lake.catalog(SILVER).table(STUDENTS.name), "id_aluno") == [
        ("sound",)
    ]
    assert run("gold") == 0
    assert sum(row.students for row in lake.read(FEATURES).collect()) == 1
    report = max(Path(lake.path("quality", "reports")).glob("*.md")).read_text()
    assert re.search(
        rf"Checked folder {lake.path(SILVER)} against .* at [\d :-]+ UTC", report
    )


def test_change_feed_propagates_to_gold_and_is_compacted(
    spark, run, loaded_lake, tmp_path
):
    inbox = tmp_path / "inbox"
    query_file = tmp_path / "question.sql"
    correction = event(1, result(TOWN, 10.0), 0)
    write_rows(
        inbox / "eventos_indicador" / "0.parquet", "eventos_indicador", [correction]
    )
    assert [run("correct", "--inbox", inbox), run("compact", "correct")] == [0, 0]
    assert (TOWN, 2024, 10.0) in collect_sorted(
        loaded_lake.read(FEATURES), *GRAIN, "taxa_alfabetizacao"
    )
    query_file.write_text("SELECT count_if(atingiu_meta) FROM meta_vs_resultado")
    assert run("sql", query_file, "--corrected", "--output", tmp_path / "met") == 0
    assert collect_sorted(spark.read.parquet(str(tmp_path / "met"))) == [(1,)]


def test_streaming_and_monthly_refresh_apply_corrections(
    spark, run, loaded_lake, tmp_path
):
    inbox = tmp_path / "inbox"
    write_rows(
        inbox / "0.parquet", "eventos_indicador", [event(1, result(TOWN, 99.0), 0)]
    )
    assert (
        run("stream", "results", "--inbox", inbox, "--output", tmp_path / "streamed")
        == 0
    )
    assert run("refresh", "--events", inbox, "--output", tmp_path / "refreshed") == 0
    for name in ("streamed", "refreshed"):
        rates = collect_sorted(
            spark.read.parquet(str(tmp_path / name)), "taxa_alfabetizacao"
        )
        assert rates == [(50.0,)] * 5 + [(99.0,)]


def test_query_and_release_commands_read_and_write_lake(
    spark, run, loaded_lake, capsys
):
    assert run("query", "attainment_by_region") == 0
    assert "Sudeste" in capsys.readouterr().out
    assert run("query", "silver_student_fact") == 0
    assert loaded_lake.holds(STUDENTS)
    assert run("release", "--highest", "pseudonymous") == 0
    columns = spark.read.parquet(
        loaded_lake.path("release", "pseudonymous", "alunos")
    ).columns
    assert "id_aluno" in columns and "proficiencia" not in columns


def test_preview_can_be_saved_as_csv(spark, sound_data, tmp_path):
    output_args = ["--rows", "2", "--output", str(tmp_path / "out"), "--format", "csv"]
    assert main(["preview", "alunos", "--source", sound_data, *output_args]) == 0
    (part_file,) = (tmp_path / "out").glob("*.csv")
    header, *rows = part_file.read_text().splitlines()
    assert header.startswith("ano,id_municipio,") and len(rows) == 2


@pytest.mark.parametrize(("command", "lines"), [("export", 5), ("query", len(QUERIES))])
def test_listing_does_not_require_lake(capsys, command, lines):
    assert main([command]) == 0
    assert len(capsys.readouterr().out.splitlines()) == lines


@pytest.mark.parametrize(
    "call", ["export typo --lake x", "export --all", "query typo", "silver"]
)
def test_invalid_arguments_exit_with_usage_error(monkeypatch, call):
    monkeypatch.delenv("CARTILHA_LAKE", raising=False)
    with pytest.raises(SystemExit, match="2"):
        main(call.split())
