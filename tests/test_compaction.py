"""Tests for measuring and compacting a merge-on-read table while applying corrections only once."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cartilha.operators import joins
from cartilha.plans.corrections.queries import correction_compaction
from cartilha.sources import files
from cartilha.sources.corrected import MergeOnReadTable
from cartilha.sources.scratch import materialize, get_scratch_root
from tests.builders import event, student
from tests.comparison import collect_sorted

AFTER_MID_SEASON = 120


@pytest.fixture
def as_if_large(configure, monkeypatch) -> None:
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


@pytest.fixture
def plans(spark, configure, monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write and hot key detection query."""
    captured_plans = []

    def spy_on(cls: type, method_name: str, get_df) -> None:
        original_method = getattr(cls, method_name)

        def capture_plan(instance, *args, **kwargs):
            captured_plans.append(
                get_df(instance)._jdf.queryExecution().executedPlan().toString()
            )
            return original_method(instance, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, capture_plan)

    configure({"spark.sql.maxMetadataStringLength": "10000"})
    spy_on(DataFrameWriter, "parquet", lambda writer: writer._df)
    spy_on(type(spark.range(0)), "freqItems", lambda df: df)
    return captured_plans


def test_corrections_are_applied_once_per_batch(spark, make_data, as_if_large, plans):
    students = [*map(student, (1, 1, 2, 3, 3, None)), student(2, None, ano=None)]
    events = [
        event(1, student(1, 790.0), 1),
        event(2, student(2), 5, operacao="delete"),
        event(3, student(None, 100.0), 1),
        event(4, student(2), 4, AFTER_MID_SEASON),
        event(5, student(4, 710.0), AFTER_MID_SEASON),
    ]
    phases_df = correction_compaction(
        spark, make_data(alunos=students, eventos_aluno=events * 2)
    )
    assert {row[:2]: row[2:5] for row in phases_df.collect()} == {
        **{(phase, None): (1, 0, None) for phase in (1, 2, 3, 4)},
        **{(phase, 2024): (4, 1, 760.0) for phase in (1, 2)},
        **{(phase, 2024): (5, 2, 750.0) for phase in (3, 4)},
    }
    assert sum(plan.count("/original]") for plan in plans) == 8
    assert sum("/pending]" in plan and "max(struct" in plan for plan in plans) == 2


def test_all_phases_report_metrics_without_events(spark, make_data):
    phases_df = correction_compaction(spark, make_data(alunos=[student(1)]))
    assert collect_sorted(phases_df, "phase", "row_count") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
    ]


@pytest.mark.parametrize("size", [0, 600])
def test_inspection_callback_receives_current_rows_and_can_abort_compaction(
    spark, tmp_path, as_if_large, monkeypatch, size
):
    def raise_connection_error(_):
        raise ConnectionError("the cluster went away")

    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", 1)
    cdc_exprs = (
        "timestamp_seconds(0) AS publicado_em",
        "id AS id_evento",
        "id % 2 = 0 AS deleted",
    )
    table = MergeOnReadTable(spark, str(tmp_path), ["key"])
    table.seed(spark.range(size).selectExpr("id", "nullif(id % 300, 0) AS key"))
    table.merge(spark.range(3, 330, 3).selectExpr("-id AS id", "id AS key", *cdc_exprs))
    expected = collect_sorted(table.read())
    scratch_before = files.names(spark, get_scratch_root(spark))
    snapshots = []

    with pytest.raises(ConnectionError):
        table.compact(raise_connection_error)
    assert table.compact(lambda df: snapshots.append(collect_sorted(df))) == []
    assert snapshots == [expected] and collect_sorted(table.read()) == expected
    assert files.names(spark, get_scratch_root(spark)) == scratch_before
    assert len(list(Path(table.path).glob("version-*"))) == 1


def test_hot_key_is_salted_when_materialized_to_single_file(
    spark, as_if_large, monkeypatch
):
    skewed_df = spark.range(800, numPartitions=4).select(
        "id", F.lit(0).cast("long").alias("key")
    )
    salts, original_join = set(), type(skewed_df).join

    def capture_salts(left_df, *args):
        if "_salt" in left_df.columns:
            salts.update(collect_sorted(left_df, "_salt"))
        return original_join(left_df, *args)

    monkeypatch.setattr(type(skewed_df), "join", capture_salts)
    keys_df = spark.range(1).toDF("key")
    assert joins.anti_join_keys(
        skewed_df, keys_df, lambda df: materialize(df.repartition(1))
    ).isEmpty()
    assert len(salts) == 4
