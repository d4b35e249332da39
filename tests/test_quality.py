import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.errors import CheckFailed
from cartilha.plans.quality import queries, screening
from cartilha.plans.quality.expectations import (
    Between,
    ForeignKey,
    NotNull,
    Unique,
    evaluate_expectations,
)
from cartilha.plans.quality.gate import (
    GATE_INPUTS,
    Coverage,
    GateClosed,
    GateResult,
    run_gate,
)
from cartilha.plans.silver.refinery import Refinery
from cartilha.sources.readers import FolderSource, Source
from tests.builders import OTHER_TOWN, TOWN, result, build_valid_tables, student, target
from tests.comparison import collect_sorted


class InMemoryTableReader(Source):
    def __init__(self, spark, frames: dict[str, DataFrame]):
        super().__init__(spark)
        self.frames = frames

    def table(self, name: str) -> DataFrame:
        return self.frames[name]


@pytest.fixture
def gate(spark, make_data, tmp_path):
    """Run the quality gate on valid data after adding raw rows and corrupting silver tables."""

    def run(
        extra_rows: dict, corruptions: dict, coverage: Coverage = Coverage(3, 2)
    ) -> GateResult:
        tables = {
            name: rows + extra_rows.get(name, [])
            for name, rows in build_valid_tables().items()
        }
        source = FolderSource(spark, make_data(**tables))
        silver_dfs = {table.name: Refinery(source).read(table) for table in GATE_INPUTS}
        silver_dfs |= {
            name: corrupt(silver_dfs[name]) for name, corrupt in corruptions.items()
        }
        return run_gate(
            source,
            InMemoryTableReader(spark, silver_dfs),
            str(tmp_path / "reports"),
            coverage,
        )

    return run


def get_failed_rule_counts(gate_result: GateResult) -> dict[str, int]:
    return {
        rule.rule_id: rule.found for rule in gate_result.outcomes if not rule.passed
    }


def without_town(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("id_municipio") != TOWN)


def with_numeric_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("id_municipio", F.col("id_municipio").cast("int"))


@pytest.mark.parametrize(
    ("added", "damage", "blocker", "found"),
    [
        ({}, {"dim_territorio": without_town}, "Q1", {"Q1": 2}),
        ({"municipios": [result("350000")]}, {}, "Q2", {"Q2": 1, "Q6": 4}),
        ({}, {"fato_indicador_municipio": with_numeric_id}, "Q2", {"Q2": 0}),
        ({"municipios": [result(TOWN, serie="3")] * 2}, {}, "Q3", {"Q3": 1}),
        ({"municipios": [result("9900001")]}, {}, "Q4", {"Q4": 1, "Q6": 4}),
        ({"alunos": [student(1, 743.0, alfabetizado="0")]}, {}, "Q5", {"Q5": 1}),
        ({}, {"fato_indicador_municipio": without_town}, "Q8", {"Q6": 2, "Q8": 4}),
    ],
)
def test_each_blocking_rule_fails_gate_after_writing_report(
    gate, added, damage, blocker, found
):
    gate_result = gate(added, damage)
    assert get_failed_rule_counts(gate_result) == found
    assert "REPROVADA" in Path(gate_result.report).read_text()
    with pytest.raises(GateClosed, match=f"failed: {blocker};"):
        gate_result.enforce()


def test_warnings_do_not_block_and_previous_reports_are_preserved(gate):
    clean = gate({}, {})
    row_with_2023_levels = result(TOWN, ano=2023, rede="2", proporcao_aluno_nivel_0=0.0)
    with_warnings = gate({"municipios": [row_with_2023_levels]}, {}, Coverage())
    assert (get_failed_rule_counts(clean), get_failed_rule_counts(with_warnings)) == (
        {},
        {"Q6": 3, "Q7": 1},
    )
    with_warnings.enforce()

    clean_report, warning_report = (
        Path(run.report).read_text() for run in (clean, with_warnings)
    )
    assert (
        "APROVADA" in clean_report and "8 passed, 0 failed, 0 blocking" in clean_report
    )
    assert (
        "| comparavel | 3 | 3 |" in clean_report
        and "2 of 3 results (66.7%)" in clean_report
    )
    assert (
        "APROVADA" in warning_report
        and "6 passed, 2 failed, 0 blocking" in warning_report
    )


def test_expectations_count_violating_rows(spark):
    rows = spark.sql(
        "VALUES ('a', 1, 0), ('a', 1, 100), ('x', NULL, 101), ('x', NULL, NULL), ('a', 2, -1), "
        "(NULL, NULL, 5), (NULL, NULL, 5) AS rows (place, year, rate)"
    )
    suite = [
        Unique(("place", "year")),
        NotNull("year"),
        Between("rate", 0, 100),
        ForeignKey("place", parent="places"),
    ]
    parents = {"places": spark.sql("VALUES ('a'), ('a'), (NULL) AS places (place)")}
    assert collect_sorted(
        evaluate_expectations(rows, suite, parents),
        "expectation",
        "row_count",
        "unexpected",
    ) == [
        ("between", 7, 2),
        ("in_parent", 7, 2),
        ("not_null", 7, 4),
        ("unique", 7, 4),
    ]


def test_bronze_validation_saves_results_without_raising(spark, lake, make_data):
    data_dir = make_data(**build_valid_tables() | {"alunos": [student(None, 1200.0)]})
    validation_df = queries.bronze_expectations(spark, data_dir, lake)
    failures_df = validation_df.filter("NOT success")
    assert collect_sorted(failures_df, "column_name") == [
        ("id_aluno",),
        ("proficiencia",),
    ]

    def read_artifact(pattern: str) -> dict:
        (path,) = Path(lake.path("quality")).glob(pattern)
        return json.loads(path.read_text())

    assert (
        len(read_artifact("expectations/metas_municipios.json")["expectations"]) == 10
    )
    assert read_artifact("validations/alunos-*.json")["passed"] is False
    summary = read_artifact("reports/bronze-*.json")
    assert (summary["tables_validated"], summary["tables_failed"]) == (3, 1)
    assert [table["expectations"] for table in summary["tables"]] == [4, 10, 4]


def test_screening_assigns_first_matching_rejection_reason(spark, lake, make_data):
    students = [
        student(None, 2000.0),
        student(1, 2000.0, id_municipio=OTHER_TOWN),
        student(2, -1.0, alfabetizado="1"),
        student(3, 700.0, alfabetizado="1", ano=None),
        student(3, ano=None),
        student(4, None),
    ]
    queries.student_row_screening(
        spark, make_data(alunos=students, municipios=[result()]), lake
    )
    outputs = FolderSource(spark, lake.path(*screening.SCREENING_FOLDER))
    assert [
        row.asDict() for row in outputs.table("alunos_aprovados").collect()
    ] == students[-1:]
    assert collect_sorted(
        outputs.table("alunos_quarentena"),
        "id_aluno",
        screening.REASON_COLUMN,
        "origem",
    ) == [
        (None, "missing_id", "alunos"),
        ("1", "unknown_municipality", "alunos"),
        ("2", "score_out_of_range", "alunos"),
        ("3", "flag_mismatch", "alunos"),
        ("3", "repeated_key", "alunos"),
    ]

    queries.student_row_screening(spark, make_data(), lake)
    assert outputs.table("alunos_quarentena").isEmpty()
    assert outputs.table("alunos_aprovados").isEmpty()


def test_screening_raises_on_row_count_mismatch(spark, lake, sound_data, monkeypatch):
    original = screening.with_rejection_reason
    monkeypatch.setattr(
        screening, "with_rejection_reason", lambda *args: without_town(original(*args))
    )
    with pytest.raises(CheckFailed, match="did not conserve"):
        queries.student_row_screening(spark, sound_data, lake)


def test_unmatched_targets_trigger_quarantine_alert(spark, make_data):
    data_dir = make_data(
        **build_valid_tables() | {"metas_municipios": [target(rede="MUNICIPAL")]}
    )
    national_df = queries.quarantine_share_alerts(spark, data_dir).filter(
        "sigla_uf = 'BR'"
    )
    assert collect_sorted(national_df, "ano", "quarantined_pct", "implausible") == [
        (2023, 0.0, False),
        (2024, 100.0, True),
    ]


def test_detects_target_trajectory_anomalies(spark, make_data):
    targets_by_year = dict(
        enumerate([60.0, None, 55.0, 130.0, 80.0, 80.0, None], start=2024)
    )
    wide_row = target(
        **{f"meta_alfabetizacao_{year}": rate for year, rate in targets_by_year.items()}
    )
    anomalies_df = queries.target_trajectory_faults(
        spark, make_data(metas_municipios=[wide_row])
    )
    expected = [(2025, "gap"), (2026, "falls"), (2027, "out_of_range")]
    assert collect_sorted(anomalies_df, "ano_meta", "fault") == expected


def test_quarantine_alert_accounts_for_sample_size(spark, make_data, caplog):
    rr_ids, sp_ids = (
        [f"{state}{n:05}" for n in range(size)] for state, size in ((14, 7), (35, 100))
    )
    targets = map(target, rr_ids[1:] + sp_ids[20:])
    data_dir = make_data(
        municipios=map(result, rr_ids + sp_ids), metas_municipios=targets
    )
    state_shares_df = queries.quarantine_share_alerts(spark, data_dir).filter(
        "sigla_uf != 'BR'"
    )
    flags = collect_sorted(state_shares_df, "sigla_uf", "quarantined", "implausible")
    assert flags == [("RR", 1, False), ("SP", 20, True)]
    assert "Quarantine alert for SP in 2024: 20 of 100 results" in caplog.messages
