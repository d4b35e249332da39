import json
import logging
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartilha.errors import CheckFailed
from cartilha.plans.bronze import queries
from cartilha.plans.bronze.discovery import register_bronze_tables
from cartilha.plans.bronze.history import LoadHistory
from cartilha.plans.bronze.ingest import ingest
from cartilha.sources import catalog
from cartilha.sources.lake import BRONZE
from cartilha.sources.readers import FolderSource
from cartilha.sources.schemas import RAW_TABLES
from tests.builders import (
    NORTHERN_MUNICIPALITY_ID,
    OTHER_TOWN,
    THIRD_TOWN,
    TOWN,
    result,
    write_rows,
)
from tests.comparison import collect_sorted


def drifted(municipality_id: str, rate: str | None = "60.0", **overrides) -> dict:
    return result(municipality_id, rate, rede=3.0) | overrides


def test_ingest_overwrites_bronze_with_exact_copy_of_source(
    spark, loaded_lake, awkward_data
):
    source = FolderSource(spark, awkward_data)
    ingest(source, loaded_lake)
    for name in RAW_TABLES:
        bronze_df = loaded_lake.folders(BRONZE).table(name)
        assert bronze_df.dtypes == source.table(name).dtypes
        assert collect_sorted(bronze_df) == collect_sorted(source.table(name))


def test_ingest_maps_source_names_to_folders_and_logs_row_counts(
    spark, lake, tmp_path, caplog
):
    write_rows(tmp_path / "municipio.parquet", "municipios", [result(), result()])
    with caplog.at_level(logging.INFO, "cartilha"):
        ingested_tables = ingest(
            FolderSource(spark, str(tmp_path)), lake, ["municipio"]
        )
    assert list(ingested_tables) == ["municipios"]
    assert "municipio: 2 rows stored in bronze/municipios" in caplog.text


def test_ingest_rejects_tables_with_same_destination(spark, lake, sound_data):
    with pytest.raises(ValueError, match="share a folder"):
        ingest(FolderSource(spark, sound_data), lake, ["municipio", "municipios"])


def test_ingest_rejects_overwriting_its_source(loaded_lake):
    bronze_source = loaded_lake.folders(BRONZE)
    with pytest.raises(ValueError, match="being read"):
        ingest(bronze_source, loaded_lake, ["alunos"])
    assert bronze_source.table("alunos").count() == 18


def test_catalog_updates_only_entries_with_schema_changes(spark, loaded_lake, caplog):
    register_bronze_tables(loaded_lake)
    loaded_lake.save(spark.sql("SELECT 1 AS renamed"), BRONZE, "dicionario")
    with caplog.at_level(logging.INFO, "cartilha"):
        assert collect_sorted(
            register_bronze_tables(loaded_lake)["dicionario"], "renamed"
        ) == [(1,)]
    assert caplog.text.count("Updating the catalog entry") == 1


def test_catalog_entry_with_missing_folder_is_logged_and_kept(
    spark, lake, sound_data, caplog
):
    ingest(FolderSource(spark, sound_data), lake, ["alunos"])
    database = lake.database(BRONZE)
    missing_path = lake.path(BRONZE, "metas_uf")
    catalog.create_database(spark, database, lake.path(BRONZE))
    catalog.register(spark, database, "metas_uf", missing_path, spark.range(1).schema)

    assert list(register_bronze_tables(lake)) == ["alunos"]
    assert catalog.list_table_names(spark, database) == ["alunos", "metas_uf"]
    assert "metas_uf is gone" in caplog.text
    assert "Registered 1 of 7 tables" in caplog.text


def test_catalog_registration_rejects_numeric_municipality_id(spark, loaded_lake):
    loaded_lake.save(spark.sql("SELECT 3500001 AS id_municipio"), BRONZE, "alunos")
    with pytest.raises(CheckFailed, match="not text in alunos"):
        register_bronze_tables(loaded_lake)


def test_history_retains_all_loads_and_flags_changes(spark, lake):
    df = spark.range(10)
    LoadHistory(lake).append(("a", df), ("b", df), ("a", df.orderBy(F.desc("id"))))
    history = LoadHistory(lake)
    history.append(("a", df.withColumn("extra", F.lit(1))))

    audit_rows = collect_sorted(
        history.audit(), "load_number", "source_table", "column_count", "changed"
    )
    assert audit_rows == [
        (1, "a", 1, None),
        (2, "b", 1, None),
        (3, "a", 1, False),
        (4, "a", 2, True),
    ]
    assert collect_sorted(history.read(history.loads()[0])) == collect_sorted(df)


def test_history_excludes_failed_loads(spark, lake):
    history = LoadHistory(lake)
    with pytest.raises(PySparkException):
        history.append(("a", spark.range(10).selectExpr("1 / (id - 9) AS n")))
    history.append(("a", spark.range(3)))
    assert [(load.load_number, load.row_count) for load in history.loads()] == [(1, 3)]


def test_audit_detects_modified_load(spark, lake):
    history = LoadHistory(lake)
    (load,) = history.append(("a", spark.range(3)))
    spark.range(1).write.mode("append").parquet(f"{history.root}/{load.folder}")
    with pytest.raises(CheckFailed, match="altered"):
        history.audit()


def test_snapshot_diff_ignores_duplicates_and_equivalent_number_formats(
    spark, make_data
):
    data = make_data(
        municipios=[result(TOWN), result(TOWN), result(OTHER_TOWN), result(None)],
        municipios_reextracao=[
            drifted(TOWN, " 6e1 "),
            drifted(OTHER_TOWN, "60,0"),
            drifted(THIRD_TOWN),
        ],
    )
    assert collect_sorted(
        queries.snapshot_diff(spark, data), "id_municipio", "change_type"
    ) == [
        (None, "removed"),
        (OTHER_TOWN, "changed"),
        (THIRD_TOWN, "added"),
    ]


def test_volume_change_above_20_percent_triggers_alert(spark, lake, make_data, caplog):
    data = make_data(
        municipios=[result(TOWN)] * 5
        + [result(NORTHERN_MUNICIPALITY_ID)] * 5
        + [result("9900001")],
        municipios_reextracao=[drifted(TOWN)] * 4
        + [drifted(NORTHERN_MUNICIPALITY_ID)] * 3,
    )
    alerts = collect_sorted(
        queries.volume_anomaly_alerts(spark, data, lake), "sigla_uf", "alert"
    )
    assert alerts == [(None, "gone"), ("RO", "drop"), ("SP", "ok")]
    (alerts_file,) = Path(lake.path("quality", "alerts")).glob("*.json")
    assert sorted(alert["alert"] for alert in json.loads(alerts_file.read_text())) == [
        "drop",
        "gone",
    ]
    assert caplog.text.count("Volume alert") == 2


def test_preview_limits_rows_and_preserves_values(spark, make_data):
    data = make_data(municipios=[result(str(n), None) for n in range(1200)])
    preview = collect_sorted(queries.source_preview(spark, data))
    assert len(set(preview)) == len(preview) == 1000
    assert set(preview) < set(
        collect_sorted(FolderSource(spark, data).table("municipios"))
    )
