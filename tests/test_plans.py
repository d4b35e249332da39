"""Tests for physical plan properties that timings on small tables would not reveal."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from cartilha.operators import joins
from cartilha.plans.analyses.headline import score_band_distribution
from cartilha.plans.silver.integration import join_results_to_targets
from cartilha.plans.silver.refinery import Refinery
from cartilha.plans.silver.tables import PARTITIONED_STUDENTS, STUDENTS
from cartilha.registry import QUERIES
from cartilha.sources.readers import FolderSource
from cartilha.sources.scratch import materialize
from cartilha.streaming.live_rates import LiveRates
from tests.builders import event, student, target

NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"} | NO_AUTO_BROADCAST)

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def written_plans(plan, monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write, with broadcast joins disabled."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        line for line in plan.splitlines() if "FileScan" in line and f"/{table}" in line
    ]


def columns_read(scan: str) -> set[str]:
    return set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]))


def test_silver_students_plan_has_no_shuffle(spark, sound_data, plan):
    query_plan = plan(Refinery.of(spark, sound_data).read(STUDENTS))
    assert "BroadcastHashJoin" in query_plan and "partitioning(" not in query_plan


def test_attainment_pushes_down_filters_and_prunes_columns(spark, sound_data, plan):
    query_plan = plan(QUERIES["attainment_by_region"](spark, sound_data))
    (results_scan,), (targets_scan,) = (
        find_table_scans(query_plan, name) for name in ("municipios", "metas_")
    )
    assert "EqualTo(ano,2024)" in results_scan and "EqualTo(rede,3)" in results_scan
    assert "EqualTo(rede,Municipal)" in targets_scan
    assert columns_read(results_scan) == {
        "ano",
        "id_municipio",
        "rede",
        "taxa_alfabetizacao",
    }
    assert columns_read(targets_scan) == {
        "ano",
        "id_municipio",
        "rede",
        "meta_alfabetizacao_2024",
    }


@pytest.mark.parametrize(
    ("name", "most_columns"),
    [
        ("score_band_distribution", 4),
        ("code_value_profile", 5),
        ("dictionary_decode", 5),
        ("orphan_municipalities", 2),
        ("naive_vs_weighted_rate", 5),
        ("indicator_from_students", 8),
        ("student_band_transitions", 5),
        ("score_inequality_by_tier", 7),
        ("approx_coverage_counts", 4),
    ],
)
def test_students_are_scanned_once_with_column_pruning(
    spark, sound_data, plan, name, most_columns
):
    df = QUERIES[name](spark, sound_data)
    df.collect()
    executed_plan = plan(df)
    (scan,) = find_table_scans(executed_plan, "alunos")
    assert len(columns_read(scan)) <= most_columns
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", executed_plan)


def test_year_and_state_filters_prune_partitions(spark, lake, sound_data, plan):
    stored_df = lake.write(
        PARTITIONED_STUDENTS, Refinery.of(spark, sound_data).students()
    )
    assert len(stored_df.inputFiles()) == 4
    query_plan = plan(stored_df.filter("ano = 2024 AND sigla_uf = 'SP'"))
    assert re.search(r"PartitionFilters: \[[^]]*= 2024\)[^]]*= SP\)", query_plan)


def test_skewed_join_key_is_salted_when_targets_are_too_large_to_broadcast(
    spark, refine, configure, monkeypatch
):
    configure(NO_AUTO_BROADCAST | {"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    results_df = spark.range(60_000, numPartitions=32).selectExpr(
        "string(if(id % 3 = 0, 0, id % 500)) AS id_municipio",
        "2024 AS ano",
        "'3' AS rede_codigo",
        "50D AS taxa_alfabetizacao",
    )
    views = refine(metas_municipios=[target(str(i)) for i in range(500)])
    joined_df = join_results_to_targets(results_df, views.current_targets())
    partition_sizes = Counter(
        joined_df.select(F.spark_partition_id(), "situacao_meta").collect()
    )
    assert {status for _, status in partition_sizes} == {"comparavel"}
    assert (
        partition_sizes.total() == 60_000 and max(partition_sizes.values()) < 60_000 / 4
    )


def test_score_band_distribution_prunes_year_partitions(spark, lake, sound_data, plan):
    stored_df = lake.write(STUDENTS, Refinery.of(spark, sound_data).students())
    assert re.search(
        r"PartitionFilters: \[[^]]*= 2024\)", plan(score_band_distribution(stored_df))
    )


def test_screening_joins_students_once_for_both_outputs(
    spark, sound_data, written_plans
):
    QUERIES["student_row_screening"](spark, sound_data)
    wide_scan_plans = [
        p for p in written_plans if "caderno" in "".join(find_table_scans(p, "alunos"))
    ]
    assert [p.count("SortMergeJoin") for p in wide_scan_plans] == [2]


def test_live_rates_batch_scans_starting_sums_once_without_shuffling_them(
    spark, lake, make_data, written_plans
):
    data_dir = make_data(alunos=[student(1)], eventos_aluno=[event(1, student(1), 0)])
    source = FolderSource(spark, data_dir)
    job = LiveRates(lake)
    job.seed(source)
    batch_df = materialize(
        job.prepare(spark.read.schema(job.feed).parquet(source.path("eventos_aluno")))
    )
    job.process(batch_df, 0)
    (lines,) = (p.splitlines() for p in written_plans if "/starting_sums" in p)
    (scan_index,) = (n for n, line in enumerate(lines) if "/starting_sums" in line)
    join_index = max(n for n in range(scan_index) if "Join" in lines[n])
    assert (
        "Bucketed: true" in lines[scan_index] and "SortMergeJoin" in lines[join_index]
    )
    assert not any("Exchange" in line for line in lines[join_index:scan_index])


def test_orphan_detection_uses_one_aggregation_and_no_join(spark, sound_data, plan):
    query_plan = plan(QUERIES["orphan_municipalities"](spark, sound_data))
    assert query_plan.count("Exchange") == 1 and not re.search("Join|Sort", query_plan)
