import logging
from dataclasses import replace
from pathlib import Path

import pytest

from cartilha.plans.bronze.discovery import register_bronze_tables
from cartilha.plans.silver import tables
from cartilha.plans.silver.build import (
    refresh_stale_tables,
    build_silver,
    reload_students,
)
from cartilha.plans.silver.facts import refine_municipal_results
from cartilha.plans.silver.refinery import Refinery
from cartilha.plans.silver.targets import MUNICIPAL_TARGET_LEVEL, get_latest_targets
from cartilha.sources.lake import BRONZE, SILVER
from tests.builders import (
    NORTHERN_MUNICIPALITY_ID,
    OTHER_TOWN,
    THIRD_TOWN,
    TOWN,
    result,
    student,
    target,
)
from tests.comparison import collect_sorted


def test_student_validity_uses_three_valued_logic(refine):
    flags = [("1", "1"), ("1", "0"), ("0", None), ("1", None), (None, None), ("S", "1")]
    students = [
        student(student_id, presenca=present, preenchimento_caderno=completed)
        for student_id, (present, completed) in enumerate(flags)
    ]
    actual = collect_sorted(
        refine(alunos=students).students(), "id_aluno", "aluno_valido"
    )
    assert [is_valid for _, is_valid in actual] == [
        True,
        False,
        False,
        None,
        None,
        False,
    ]


def test_results_are_decoded_despite_type_drift(spark):
    raw_df = spark.sql("SELECT 2024L AS ano, 3500001 AS id_municipio, 3.0D AS rede")
    silver_df = refine_municipal_results(raw_df)
    columns = ["ano", "id_municipio", "rede_nome", "tem_distribuicao_nivel"]
    assert collect_sorted(silver_df, *columns) == [(2024, TOWN, "Municipal", False)]


def test_latest_published_target_is_used_even_if_null(refine):
    target_rows = [
        target(TOWN, 70.0, 2023),
        target(TOWN, None, 2025),
        target(TOWN, 99.0, None),
        target(OTHER_TOWN, 50.0, 2024, nivel_alfabetizacao="5"),
        target(OTHER_TOWN, 55.0, 2024, nivel_alfabetizacao="9"),
        target(OTHER_TOWN, 55.0, 2024, nivel_alfabetizacao=" 10"),
    ]
    targets_df = refine(metas_municipios=target_rows).read(tables.TARGETS)
    columns = ["id_municipio", "safra", "meta_alfabetizacao", "nivel_alfabetizacao"]
    expected = [(TOWN, 2025, None, 3)] * 7 + [(OTHER_TOWN, 2024, 55.0, 10)] * 7
    assert collect_sorted(targets_df, *columns) == expected


def test_target_years_are_parsed_from_column_names(refine):
    wide_df = refine(metas_municipios=[target()]).raw_table("metas_municipios")
    renamed_df = wide_df.withColumnRenamed(
        "meta_alfabetizacao_2024", "meta_alfabetizacao_2031"
    )
    years = collect_sorted(
        get_latest_targets(renamed_df, MUNICIPAL_TARGET_LEVEL), "ano_meta"
    )
    assert years == [(year,) for year in range(2025, 2032)]


def test_all_results_have_status_and_only_comparable_ones_have_attainment_flag(refine):
    cases = [
        (result(TOWN, 60.0), "comparavel", True),
        (result(TOWN, 59.9), "comparavel", False),
        (result(TOWN, None), "comparavel", None),
        (result(TOWN, ano=2023), "ano_base", None),
        (result(THIRD_TOWN, ano=2023), "ano_base", None),
        (result(TOWN, ano=None), "meta_nao_publicada", None),
        (result(TOWN, ano=2031), "meta_nao_publicada", None),
        (result(OTHER_TOWN), "meta_nao_publicada", None),
        (result(THIRD_TOWN), "municipio_sem_meta", None),
        (result(None), "municipio_sem_meta", None),
    ]
    indexed_rows = [row | {"media_portugues": i} for i, (row, *_) in enumerate(cases)]
    target_rows = [
        target(TOWN),
        target(OTHER_TOWN, None),
        target(THIRD_TOWN, rede="Estadual"),
    ]
    views = refine(
        municipios=[*indexed_rows, result(rede="2")],
        metas_municipios=[*target_rows, target(None)],
    )
    actual = collect_sorted(
        views.integration(), "media_portugues", "situacao_meta", "atingiu_meta"
    )
    assert [row[1:] for row in actual] == [case[1:] for case in cases]
    assert collect_sorted(views.quarantine(), "media_portugues") == [
        (5,),
        (6,),
        (7,),
        (8,),
        (9,),
    ]


def test_build_from_catalog_registers_declared_tables_matching_folder_source(
    loaded_lake, caplog
):
    register_bronze_tables(loaded_lake)
    with caplog.at_level(logging.INFO, "cartilha"):
        build_silver(Refinery(loaded_lake.catalog(BRONZE)), loaded_lake)
    folder_views = Refinery(loaded_lake.folders(BRONZE))
    for table in tables.SILVER_TABLES:
        catalog_df = loaded_lake.catalog(SILVER).table(table.name)
        # The catalog lists partition columns last.
        assert catalog_df.columns == sorted(
            table.schema.names, key=table.partition_by.count
        )
        catalog_df = catalog_df.select(*table.schema.names)
        metadata = loaded_lake.spark.catalog.getTable(
            f"{loaded_lake.database(SILVER)}.{table.name}"
        )
        assert (catalog_df.schema, metadata.description) == (
            table.schema,
            table.description,
        )
        assert collect_sorted(catalog_df) == collect_sorted(folder_views.read(table))
    assert "bronze.alunos: 18 rows" in caplog.text
    assert "silver.fato_meta: 35 rows" in caplog.text
    assert "2 of 3 met their target (66.7%)" in caplog.text


def test_clean_run_clears_previous_quarantine(refine, lake):
    assert build_silver(refine(municipios=[result()]), lake).silver["quarentena"] == 1
    build_silver(refine(municipios=[result()], metas_municipios=[target()]), lake)
    assert lake.catalog(SILVER).table("quarentena").count() == 0


def test_refresh_writes_only_missing_incomplete_or_stale_tables(refine, lake):
    def list_data_files() -> list[set[str]]:
        return [set(lake.read(table).inputFiles()) for table in requested_tables]

    requested_tables = [tables.MUNICIPAL_RESULTS, tables.TERRITORIES]
    initial_views = refine(municipios=[result(TOWN)])
    refresh_stale_tables(initial_views, lake, requested_tables)
    files_before = list_data_files()
    Path(lake.path_of(tables.TERRITORIES), "_SUCCESS").unlink()
    refresh_stale_tables(initial_views, lake, requested_tables)
    assert [old == new for old, new in zip(files_before, list_data_files())] == [
        True,
        False,
    ]

    refresh_stale_tables(
        refine(municipios=[result(OTHER_TOWN)]), lake, requested_tables[:1]
    )
    assert [lake.read(table).first().id_municipio for table in requested_tables] == [
        OTHER_TOWN
    ] * 2
    assert not lake.holds(tables.STUDENTS)


def test_reload_fully_overwrites_only_the_requested_year(refine, lake):
    table = tables.PARTITIONED_STUDENTS
    other_year_rows = [student(1, ano=2023), student(2, ano=None, id_municipio=None)]
    initial_views = refine(
        alunos=[
            *other_year_rows,
            student(3),
            student(4, id_municipio=NORTHERN_MUNICIPALITY_ID),
        ]
    )
    files_before = lake.write(table, initial_views.students()).inputFiles()
    reload_students(refine(alunos=[student(5), student(6, ano=2023)]), lake, 2024)

    stored_df = lake.catalog(SILVER).table(table.name)
    assert collect_sorted(stored_df, "id_aluno", "sigla_uf") == [
        ("1", "SP"),
        ("2", None),
        ("5", "SP"),
    ]
    other_year_files = {path for path in files_before if "ano=2024" not in path}
    assert len(other_year_files) == 2 and other_year_files < set(
        lake.read(table).inputFiles()
    )


def test_reload_rejects_unpartitioned_table(refine, lake):
    views = refine(alunos=[student(1)])
    lake.write(replace(tables.STUDENTS, partition_by=()), views.students())
    with pytest.raises(ValueError, match="not partitioned by year"):
        reload_students(views, lake, 2024)
