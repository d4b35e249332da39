"""Tests for writing year-partitioned tables without buffering all of a task's rows."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from cartilha.plans.silver.tables import STUDENTS
from cartilha.plans.workflow.queries import lake_workflow_recovery
from cartilha.sources.files import unique_name
from cartilha.sources.lake import SILVER, Table
from cartilha.sources.schemas import INT, TEXT, schema
from cartilha.streaming.queries import stream_gold_refresh
from tests.builders import build_valid_tables, student

NOTES = Table(
    SILVER, "notes", "Made up for the test.", schema(ano=INT, text=TEXT), ("ano",)
)


@pytest.fixture
def sorts(spark, monkeypatch) -> dict[str, list[bool]]:
    """Record, by path, whether each write's session plans a sort for year-partitioned output."""
    sorts_by_path = {}
    original_parquet = DataFrameWriter.parquet
    probe_table = f"probe_{unique_name()}"
    spark.sql(
        f"CREATE TABLE {probe_table} (id LONG, ano LONG) USING parquet PARTITIONED BY (ano)"
    )

    def record_write(writer: DataFrameWriter, path: str, **options) -> None:
        explain_sql = (
            f"EXPLAIN INSERT INTO {probe_table} SELECT id, id % 2 FROM range(9)"
        )
        sorts_by_path.setdefault(path, []).append(
            "Sort" in writer._df.sparkSession.sql(explain_sql).first()[0]
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return sorts_by_path


def test_gold_refresh_writes_students_without_sorting(spark, lake, sound_data, sorts):
    stream_gold_refresh(spark, sound_data, lake)
    assert sorts[lake.path_of(STUDENTS)] == [False]


def test_both_recovery_attempts_write_students_without_sorting(
    spark, lake, make_data, sorts
):
    edge_cases = [student(1), student(None, ano=None), student(2, ano=2023), student(1)]
    rejected = student(3, 700.0, ano=2022, alfabetizado="1")
    lake_workflow_recovery(
        spark,
        make_data(**build_valid_tables() | {"alunos": [*edge_cases, rejected]}),
        lake,
    )
    assert sorts[lake.path_of(STUDENTS)] == [False, False]
    key_counts = Counter(
        map(tuple, lake.read(STUDENTS).select("ano", "id_aluno").collect())
    )
    assert key_counts == {(2024, "1"): 2, (None, None): 1, (2023, "2"): 1}


def test_unsorted_write_inherits_session_config_without_modifying_it(
    spark, lake, configure
):
    configure({"spark.sql.parquet.compression.codec": "gzip"})
    original_conf = spark.conf.getAll
    (path,) = lake.unsorted().write(NOTES, spark.sql("SELECT 2024 AS ano")).inputFiles()
    assert path.endswith(".gz.parquet") and spark.conf.getAll == original_conf


@pytest.mark.parametrize("years", [0, 3, 40])
def test_writes_one_file_per_year_preserving_nulls_and_duplicates(spark, lake, years):
    input_df = spark.range(years * 14, numPartitions=1).selectExpr(
        f"int(nullif(id % {years}, 0)) AS ano", "string(nullif(id % 7, 0)) AS text"
    )
    lake.write(NOTES, spark.sql("SELECT 1999 AS ano"))
    stored_df = lake.unsorted().write(NOTES, input_df)
    assert Counter(stored_df.collect()) == Counter(input_df.collect())
    assert len(stored_df.inputFiles()) == years
