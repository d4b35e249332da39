"""Tests for analysis, gold table, profiling and release behavior not covered by SQL equivalence."""

import csv
import json
import logging
from pathlib import Path

import pytest

from cartilha.plans.analyses import queries
from cartilha.plans.analyses.export import ANALYSES, export_analyses
from cartilha.plans.gold import queries as gold
from cartilha.plans.privacy import queries as privacy
from cartilha.plans.privacy.classification import (
    STUDENT_COLUMN_SENSITIVITY,
    Sensitivity,
    select_by_sensitivity,
)
from cartilha.plans.profiling import queries as profiling
from cartilha.plans.profiling.structure import storage_footprint
from cartilha.registry import QUERIES, get_equivalent_sql
from cartilha.sources.readers import FolderSource
from cartilha.sources.schemas import RAW_TABLES
from tests.builders import (
    OTHER_TOWN,
    TOWN,
    result,
    build_valid_tables,
    student,
    target,
    write_rows,
)
from tests.comparison import collect_sorted, run_sql


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("attainment_by_region", "percentual"),
        ("score_band_distribution", "faixa_proximidade"),
        ("farthest_from_target", "id_municipio"),
        ("quarantine_by_reason", "linhas"),
        ("state_rate_change", "variacao"),
    ],
)
def test_headline_analyses_match_sql_sort_order(spark, awkward_data, name, column):
    expected = run_sql(get_equivalent_sql(QUERIES[name]), awkward_data)[
        column
    ].to_pylist()
    assert [
        row[column] for row in QUERIES[name](spark, awkward_data).collect()
    ] == expected


def test_export_writes_plain_csv_and_preserves_sort_order(spark, refine, tmp_path):
    special_chars_id = ' a,"b" ç'
    results = [
        result(TOWN, None),
        result(OTHER_TOWN, 55.0),
        result(special_chars_id, 10.0),
    ]
    targets = [
        target(municipality_id)
        for municipality_id in (TOWN, OTHER_TOWN, special_chars_id)
    ]
    silver = refine(municipios=results, metas_municipios=targets)
    initial_paths = export_analyses(
        spark, silver, str(tmp_path), ["farthest_from_target"]
    )
    paths = export_analyses(spark, silver, str(tmp_path))

    def read_csv_rows(folder: str) -> list[list[str]]:
        (part_file,) = Path(folder).glob("*.csv")
        return list(csv.reader(part_file.read_text(encoding="utf-8").splitlines()))

    assert list(paths) == list(ANALYSES)
    assert read_csv_rows(paths["farthest_from_target"])[1:] == [
        [special_chars_id, "", "", "10.0", "60.0", "-50.0"],
        [OTHER_TOWN, "SP", "Sudeste", "55.0", "60.0", "-5.0"],
        [TOWN, "SP", "Sudeste", "", "60.0", ""],
    ]
    assert read_csv_rows(initial_paths["farthest_from_target"]) == read_csv_rows(
        paths["farthest_from_target"]
    )
    header = ["motivo_quarentena", "linhas", "municipios", "ufs"]
    assert read_csv_rows(paths["quarantine_by_reason"]) == [header]


def test_export_rejects_unknown_analysis_before_writing(spark, refine, tmp_path):
    with pytest.raises(ValueError, match="Unknown analysis typo"):
        export_analyses(
            spark, refine(), str(tmp_path / "out"), ["state_rate_change", "typo"]
        )
    assert not (tmp_path / "out").exists()


def test_students_needed_for_target_ranks_by_score_then_weight(spark, make_data):
    below_cutoff = [
        (742.0, 1.0),
        (700.0, 1.0),
        (700.0, 2.0),
        (700.0, 2.0),
        (650.0, 3.0),
    ]
    students = [
        student(None, score, peso_aluno=weight, id_municipio=municipality_id)
        for municipality_id in "abcde"
        for score, weight in [(800.0, 1.0), *below_cutoff]
    ]
    targets = map(target, "abcde", [10.0, 40.0, 40.1, 100.0, 101.0])
    data = make_data(alunos=students, metas_municipios=targets)
    students_needed_df = queries.students_needed_for_target(spark, data)
    assert collect_sorted(
        students_needed_df, "id_municipio", "students_needed", "lowest_score"
    ) == [
        ("b", 2, 700.0),
        ("c", 3, 700.0),
        ("d", 5, 650.0),
    ]


def test_identical_scores_yield_zero_variance_and_null_shares(spark, make_data):
    students = [
        student(n, 700.1, id_escola=str(n % 3), peso_aluno=0.1 + n / 7)
        for n in range(9)
    ]
    tiers_df = queries.score_inequality_by_tier(spark, make_data(alunos=students))
    assert collect_sorted(tiers_df, "score_variance", "share_pct") == [(0.0, None)] * 5


def test_balanced_panel_flags_missing_years_without_imputing(spark, make_data):
    results = [
        result(TOWN, 40.0, 2022),
        result(TOWN, 50.0),
        result(OTHER_TOWN, None, 2023),
    ]
    panel_df = gold.gold_balanced_panel(spark, make_data(municipios=results))
    columns = ["id_municipio", "ano", "observed", "previous_rate", "rate_change"]
    assert collect_sorted(panel_df, *columns) == [
        (TOWN, 2022, True, None, None),
        (TOWN, 2023, False, 40.0, None),
        (TOWN, 2024, True, None, None),
        (OTHER_TOWN, 2022, False, None, None),
        (OTHER_TOWN, 2023, True, None, None),
        (OTHER_TOWN, 2024, False, None, None),
    ]


def test_dashboard_aggregates_by_state_region_and_country(spark, lake, sound_data):
    metrics = (
        queries.dashboard_extracts(spark, sound_data, lake)
        .filter("ano = 2024")
        .collect()
    )
    values = {(row.panel, row.entity_id, row.metric): row.value for row in metrics}
    assert len(values) == len(metrics)
    expected = {
        ("students", "BR", "students"): 9,
        ("students", "Sudeste", "students"): 6,
        ("students", "RO", "participation_pct"): 200 / 3,
        ("students", "SP", "literacy_rate"): 50,
        ("students", "SP", "proximo_abaixo_pct"): 50,
        ("attainment", "BR", "met_target"): 2,
        ("attainment", "SP", "met_target_pct"): 100,
        ("attainment", "Norte", "mean_distance"): -10,
        ("trend", "BR", "stagnant"): 3,
        ("public_network", "SP", "distancia_meta"): 0,
        ("public_network", "BR", "distancia_meta"): -10,
    }
    assert {key: values[key] for key in expected} == pytest.approx(expected)
    assert len(list(Path(lake.path("gold", "dashboard")).glob("*/_SUCCESS"))) == 4


def test_bronze_exploration_flags_only_violated_findings(spark, lake, make_data):
    tables = build_valid_tables()
    tables["metas_municipios"] += [target(TOWN, 45.0, 2025), target("5300108")]
    baseline_df = profiling.bronze_exploration(spark, make_data(**tables))
    assert collect_sorted(baseline_df, "holds") == [(True,)] * 10

    tables["alunos"] += [student("x", 800.0, alfabetizado="0", presenca="0")] * 2
    findings = profiling.bronze_exploration(spark, make_data(**tables), lake).collect()
    violations = {
        row.finding_number: json.loads(row.evidence)
        for row in findings
        if not row.holds
    }
    assert violations == {
        6: {"null_scores": 6, "unexplained": 2},
        7: {"scored": 14, "contradictions": 2},
        10: {"distinct_keys": 35, "surplus_rows": 1},
    }
    assert (
        len(list(Path(lake.path("quality", "reports")).glob("exploration-*.md"))) == 1
    )


def test_coverage_gaps_logs_states_with_targets_but_no_results(
    spark, make_data, caplog
):
    targets = [target(sigla_uf=state) for state in ("SP", "RR", "DF", None)]
    profiling.coverage_gaps(
        spark, make_data(**build_valid_tables() | {"metas_uf": targets})
    )
    assert "States with targets but no results: DF, RR" in caplog.messages


def test_storage_footprint_matches_files_on_disk(spark, sound_data):
    footprint_df = profiling.storage_footprint(spark, sound_data)
    assert collect_sorted(
        footprint_df, "table_name", "file_count", "stored_bytes", "row_count"
    ) == sorted(
        (
            name,
            1,
            Path(sound_data, f"{name}.parquet").stat().st_size,
            len(build_valid_tables()[name]),
        )
        for name in RAW_TABLES
    )


def test_release_stores_sensitivity_in_column_metadata(spark, lake, sound_data):
    privacy.public_student_projection(spark, sound_data, lake)
    release_df = spark.read.parquet(lake.path("release", "public", "alunos"))
    assert [field.metadata for field in release_df.schema] == [
        {"sensitivity": "public"}
    ] * 7


def test_select_by_sensitivity_drops_unclassified_columns(spark):
    df = spark.sql(
        "SELECT 'x' AS nome, '1' AS id_aluno, 700.0 AS proficiencia, 2024 AS ano"
    )
    assert select_by_sensitivity(
        df, STUDENT_COLUMN_SENSITIVITY, Sensitivity.PSEUDONYMOUS
    ).columns == ["id_aluno", "ano"]


def test_small_school_suppression_ignores_duplicates_and_absentees(spark, make_data):
    small_school_rows = [student(n, id_escola="small") for n in range(9)] * 2
    safe_school_rows = [student(n, id_escola="safe") for n in range(10)]
    data = make_data(
        alunos=[
            *small_school_rows,
            *safe_school_rows,
            student("absent", None, id_escola="small"),
        ]
    )
    schools_df = privacy.school_aggregate_release(spark, data)
    assert collect_sorted(
        schools_df, "id_escola", "tested", "literacy_rate", "mean_score"
    ) == [
        ("safe", 10, 100.0, 750.0),
        ("small", 9, None, None),
    ]


def test_storage_footprint_counts_empty_files(spark, tmp_path):
    for name, row_counts in {"sparse": [0, 2, 0], "empty": [0]}.items():
        for file_index, row_count in enumerate(row_counts):
            write_rows(
                tmp_path / name / f"{file_index}.parquet",
                "alunos",
                [student(1)] * row_count,
            )
    bytes_by_table = {
        f.name: sum(part_file.stat().st_size for part_file in f.iterdir())
        for f in tmp_path.iterdir()
    }
    footprint_df = storage_footprint(
        FolderSource(spark, str(tmp_path)), list(bytes_by_table)
    )
    assert collect_sorted(footprint_df.drop("bytes_per_row")) == [
        ("empty", 1, 1, bytes_by_table["empty"], 0),
        ("sparse", 3, 3, bytes_by_table["sparse"], 2),
    ]


def test_scan_volume_matches_size_of_files_read(spark, lake, sound_data, caplog):
    report_df = queries.analysis_scan_volume(spark, sound_data, lake)
    volumes = {row[0]: row[1:] for row in report_df.collect()}
    folder = Path(lake.path("silver", "fatos", "fato_aluno"))
    sizes = {
        part_file: part_file.stat().st_size for part_file in folder.glob("*/*.parquet")
    }
    total_bytes = sum(sizes.values())
    partition_bytes = sum(map(sizes.get, folder.glob("ano=2024/*.parquet")))
    assert volumes["score_band_distribution"] == (
        "fato_aluno",
        18,
        6,
        total_bytes,
        partition_bytes,
    )
    assert {
        name: stats[:3] for name, stats in volumes.items() if stats[3] == stats[4]
    } == {
        "attainment_by_region": ("meta_vs_resultado", 6, 3),
        "farthest_from_target": ("meta_vs_resultado", 6, 3),
        "quarantine_by_reason": ("quarentena", 0, 0),
        "state_rate_change": ("fato_indicador_municipio", 6, 6),
    }
    with caplog.at_level(logging.INFO, "cartilha"):
        export_analyses(spark, lake, lake.path("exports"), ["score_band_distribution"])
    assert f"{partition_bytes / 1e6:.3f} MB scanned" in caplog.text


def test_school_release_is_written_to_pseudonymous_folder(spark, lake, sound_data):
    privacy.school_aggregate_release(spark, sound_data, lake)
    assert [path.parent.name for path in Path(lake.path("release")).glob("*/*")] == [
        "pseudonymous"
    ]
