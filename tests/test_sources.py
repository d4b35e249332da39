import logging
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartilha.domain import STATES
from cartilha.sources import bucketed, catalog, corrected, files
from cartilha.sources.bucketed import BucketedTable
from cartilha.sources.corrected import MergeOnReadTable
from cartilha.sources.event_log import EventLog
from cartilha.sources.readers import ConnectorSource, FallbackSource, TableNotFound
from cartilha.sources.schemas import TARGET_MESSAGES
from cartilha.sources.scratch import materialize, get_scratch_root, temporary
from cartilha.sources.states import read_states
from tests.builders import message, write_rows
from tests.comparison import collect_sorted


def test_fallback_reads_each_table_from_first_available_location(
    spark, tmp_path, caplog
):
    remote = tmp_path / "remote"
    local = tmp_path / "local"
    spark.range(1).write.parquet(str(remote / "both"))
    spark.range(5).write.parquet(str(local / "both"))
    spark.range(2).write.parquet(str(local / "unfinished"))
    spark.range(9).write.parquet(str(remote / "unfinished" / "_temporary"))
    (remote / "unfinished" / "notes.txt").write_text("not a table")
    source = FallbackSource(spark, {"remote": str(remote), "local": str(local)})

    with caplog.at_level(logging.WARNING):
        assert source.table("both").count() == 1
        assert not caplog.records
        assert source.table("unfinished").count() == 2
    assert "unfinished is not in the remote location" in caplog.text
    with pytest.raises(TableNotFound, match="nowhere"):
        source.table("nowhere")


def test_fallback_merges_schemas_across_files(spark, tmp_path):
    table_dir = tmp_path / "table"
    spark.sql("SELECT 1 AS a, 'x' AS b").write.parquet(str(table_dir))
    spark.sql("SELECT true AS c, 2 AS a").write.mode("append").parquet(str(table_dir))
    (table_dir / "readme.csv").write_text("a,b")
    df = FallbackSource(spark, {"only": str(tmp_path)}).table("table")
    assert collect_sorted(df, "a", "b", "c") == [(1, "x", None), (2, None, True)]


def test_connector_substitutes_table_name_in_options(spark, tmp_path):
    (tmp_path / "municipio.csv").write_text("id_municipio\n0012345\n")
    source = ConnectorSource(
        spark, "csv", {"path": f"{tmp_path}/{{table}}.csv", "header": "true"}
    )
    assert collect_sorted(source.table("municipio")) == [("0012345",)]


def test_builtin_states_match_supplied_lookup_table(spark, small_data):
    assert (
        collect_sorted(read_states(spark))
        == collect_sorted(read_states(spark, small_data))
        == sorted(STATES)
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary(spark.range(3)) as df:
        assert df.count() == 3
        paths = df.inputFiles()
    assert not any(files.exists(spark, path) for path in paths)


def test_commit_json_does_not_overwrite_existing_file(spark, tmp_path):
    files.commit_json(spark, str(tmp_path), "1.json", {"writer": "first"})
    with pytest.raises(FileExistsError):
        files.commit_json(spark, str(tmp_path), "1.json", {"writer": "second"})
    assert files.names(spark, str(tmp_path)) == ["1.json"]
    assert files.read_json(spark, f"{tmp_path}/1.json") == {"writer": "first"}


def test_register_does_not_replace_managed_table(spark, lake):
    database = lake.database("other")
    catalog.create_database(spark, database, lake.path("other"))
    spark.range(3).write.saveAsTable(f"{database}.precious")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register(
            spark, database, "precious", lake.path("new"), spark.range(1).schema
        )
    assert spark.table(f"{database}.precious").count() == 3


@pytest.fixture
def counters(spark, tmp_path, monkeypatch) -> BucketedTable:
    monkeypatch.setattr(bucketed, "ROWS_PER_BUCKET", 10)
    df = spark.range(40).withColumn("n", F.lit(0))
    table = BucketedTable(spark, str(tmp_path / "counters"), ["id"])
    table.create(df.schema, 40, df)
    return table


def increment(rows):
    return rows.withColumn("n", F.col("n") + (F.col("id") == 0).cast("int"))


def test_update_is_idempotent_and_rewrites_only_affected_buckets(spark, counters):
    files_before = set(counters.read().inputFiles())
    buckets = counters.buckets_of(spark.range(1))
    counters.update(buckets, increment, batch_id=7)
    reopened = BucketedTable(spark, counters.path, ["id"])
    reopened.update(buckets, increment, batch_id=7)
    assert collect_sorted(reopened.read()) == [
        (key, int(key == 0)) for key in range(40)
    ]
    assert (
        len(files_before) > 1
        and len(files_before - set(reopened.read().inputFiles())) == 1
    )


def test_failed_update_leaves_table_unchanged(spark, counters):
    with pytest.raises(PySparkException):
        counters.update([0, 1], lambda rows: rows.withColumn("n", F.expr("int(1 / n)")))
    assert (
        collect_sorted(BucketedTable(spark, counters.path, ["id"]).read(), "n")
        == [(0,)] * 40
    )


def test_superseded_files_are_cleaned_up(spark, counters):
    for _ in range(4):
        counters.update(counters.buckets_of(spark.range(1)), increment)
    assert len(list(Path(counters.path).glob("rows-*"))) == 3
    assert collect_sorted(counters.read().agg(F.count("*"), F.sum("n"))) == [(40, 4)]


def test_event_log_does_not_commit_files_from_aborted_write(spark, tmp_path):
    staged = "_temporary/0/task_202503010000_0001_m_000000/landing_month=2025-03-01/part-0.parquet"
    for path in (tmp_path / "log" / staged, tmp_path / "batch.parquet"):
        write_rows(path, "mensagens_metas", [message(1, "body")])
    log = EventLog(spark, str(tmp_path / "log"), TARGET_MESSAGES, "id_mensagem")
    log.append(
        spark.read.schema(TARGET_MESSAGES).parquet(str(tmp_path / "batch.parquet"))
    )
    assert collect_sorted(log.read(), "id_mensagem") == [(1,)]


def test_read_states_warns_when_table_is_missing(spark, tmp_path, caplog):
    assert read_states(spark, str(tmp_path)).count() == len(STATES)
    assert "holds no table estados" in caplog.text


def make_change_event(spark, key: int, event_id: int, deleted: bool = False):
    """Build a change event that sets the key's value to `event_id`. Higher IDs are newer."""
    return spark.sql(
        f"SELECT {key}L id, {event_id}L value, timestamp_seconds({event_id}) publicado_em, "
        f"{event_id}L id_evento, {deleted} deleted"
    )


@pytest.fixture
def reopen(spark, tmp_path):
    def open_table() -> MergeOnReadTable:
        table = MergeOnReadTable(spark, str(tmp_path), ["id"])
        table.seed(spark.range(6).selectExpr("id", "-1L AS value"))
        return table

    return open_table


def test_merge_writes_only_keys_in_batch(spark, tmp_path, reopen):
    for key in range(5):
        table = reopen()
        files_before = set(tmp_path.rglob("*.parquet"))
        table.merge(
            make_change_event(spark, key, 10).union(
                make_change_event(spark, key, 20 + key)
            )
        )
        files_after = set(tmp_path.rglob("*.parquet"))
        added_df = spark.read.parquet(*map(str, files_after - files_before))
        assert files_before < files_after and collect_sorted(
            added_df, "id", "value"
        ) == [(key, 20 + key)]

    expected = collect_sorted(reopen().read())
    assert reopen().compact() == [] and collect_sorted(reopen().read()) == expected
    assert len(list(tmp_path.glob("version-*"))) == 1
    assert spark.read.parquet(*map(str, tmp_path.rglob("*.parquet"))).count() == 6


def test_stale_events_are_ignored_after_compaction(spark, reopen):
    table = reopen()
    table.merge(
        make_change_event(spark, 0, 5, deleted=True).union(
            make_change_event(spark, 1, 6)
        )
    )
    table.compact()
    table.merge(
        make_change_event(spark, 0, 3).union(
            make_change_event(spark, 1, 4, deleted=True)
        )
    )
    assert collect_sorted(table.read().filter("id < 3")) == [(1, 6, 6), (2, -1, None)]


def test_compaction_retry_reports_files_from_other_runs_without_deleting_them(
    spark, tmp_path, reopen, monkeypatch
):
    def fail_commit(*_):
        raise ConnectionError("the cluster went away")

    reopen().merge(make_change_event(spark, 0, 1))
    expected = collect_sorted(reopen().read())
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "commit_json", fail_commit)
        reopen().compact()
    assert collect_sorted(reopen().read()) == expected

    monkeypatch.setattr(corrected, "_written", {})
    old_versions = sorted(map(str, tmp_path.glob("version-*")))
    assert reopen().compact() == old_versions and all(
        Path(path).exists() for path in old_versions
    )
    assert collect_sorted(reopen().read()) == expected
