"""Tests for streaming jobs with duplicate deliveries, out-of-order events and failures."""

import json
import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cartilha.plans.gold.build import build_gold
from cartilha.plans.gold.tables import GOLD_TABLES
from cartilha.plans.silver.tables import SILVER_TABLES
from cartilha.registry import get_equivalent_sql
from cartilha.sources import bucketed
from cartilha.sources.lake import BRONZE
from cartilha.sources.readers import FolderSource
from cartilha.sources.scratch import get_scratch_root
from cartilha.streaming import queries
from cartilha.streaming.consumer import FileStreamSource
from cartilha.streaming.corrected_layer import CorrectedLayer
from cartilha.streaming.jobs import JOBS
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    OTHER_TOWN,
    THIRD_TOWN,
    TOWN,
    event,
    message,
    result,
    student,
    target,
    write_rows,
)
from tests.comparison import assert_matches_sql, collect_sorted

# Job name -> (query, input feed, last write of each micro-batch).
CASES = {
    "landing": (queries.stream_event_landing, "eventos_indicador", "landed.append"),
    "monitor": (queries.stream_feed_monitor, "eventos_indicador", "counted.write"),
    "results": (queries.stream_indicator_upserts, "eventos_indicador", "table.merge"),
    "verdicts": (queries.stream_verdict_changes, "eventos_indicador", "changes.update"),
    "students": (queries.stream_student_upserts, "eventos_aluno", "quarantine.append"),
    "rates": (queries.stream_live_municipal_rates, "eventos_aluno", "students.merge"),
    "messages": (
        queries.stream_message_parsing,
        "mensagens_metas",
        "quarantine.append",
    ),
    "targets": (queries.stream_target_revisions, "mensagens_metas", "targets.update"),
}


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Return a helper that writes events to the inbox and processes them with a new job instance."""

    def run_job(job_name: str, data_dir: str, *events: dict):
        inbox = tmp_path / "inbox"
        write_rows(
            inbox / f"{len(list(inbox.glob('*')))}.parquet", CASES[job_name][1], events
        )
        job = JOBS[job_name](lake)
        job.seed(FolderSource(spark, data_dir))
        job.drain(FileStreamSource(str(inbox)))
        return job

    return run_job


@pytest.mark.parametrize("name", JOBS)
def test_job_tolerates_reordering_duplicates_and_failures(
    spark, lake, make_data, tmp_path, monkeypatch, name
):
    query, feed, last_write = CASES[name]
    tables = generate_edge_case_tables(seed=2)
    monkeypatch.setattr(bucketed, "ROWS_PER_BUCKET", 10)
    monkeypatch.setattr(bucketed, "MAX_BUCKETS", 3)
    data_dir = make_data(**tables)
    source = FileStreamSource(str(tmp_path / "inbox"), files_per_batch=1)
    deliveries = random.Random(3).sample(tables[feed] * 2, 2 * len(tables[feed]))
    for file_index in range(2):
        write_rows(
            Path(source.folder, f"{file_index}.parquet"),
            feed,
            deliveries[file_index::2],
        )

    def restart_job():
        job = JOBS[name](lake)
        job.seed(FolderSource(spark, data_dir))
        return job

    def write_then_fail(write, *args):
        write(*args)
        raise ConnectionError("the cluster went away")

    table, method = last_write.split(".")
    for fail_after_write in (False, True):
        job = restart_job()
        write = (
            getattr(getattr(job, table), method)
            if fail_after_write
            else lambda *_: None
        )
        setattr(getattr(job, table), method, partial(write_then_fail, write))
        with pytest.raises(StreamingQueryException, match="went away"):
            job.drain(source)
    assert_matches_sql(restart_job().drain(source), get_equivalent_sql(query), data_dir)


def test_late_upsert_does_not_undo_delete_and_invalid_events_are_quarantined(
    make_data, deliver
):
    data_dir = make_data(
        municipios=[result(TOWN), result(TOWN), result(OTHER_TOWN), result(None)]
    )
    invalid_events = [
        event(8, result(None), 9),
        event(9, result(OTHER_TOWN), 9, operacao="UPSERT"),
    ]
    deliver(
        "results",
        data_dir,
        event(1, result(TOWN), 5, operacao="delete"),
        *invalid_events,
    )
    job = deliver(
        "results",
        data_dir,
        event(2, result(TOWN, 99.0), 4, received=60),
        *invalid_events,
    )
    assert collect_sorted(job.read(), "id_municipio", "id_evento") == [
        (None, None),
        (OTHER_TOWN, None),
    ]
    reasons = collect_sorted(job.quarantine.read(), "id_evento", "motivo_quarentena")
    assert reasons == [(8, "null_in_key"), (9, "unknown_operation")]


def test_student_transfer_retracts_previous_contribution(spark, make_data, deliver):
    duplicate_rows = [student(1, 800.0, peso_aluno=0.1)] * 2
    data_dir = make_data(
        alunos=[
            *duplicate_rows,
            student(2, None),
            student(3, 700.0, id_municipio=OTHER_TOWN),
        ]
    )
    columns = ["id_municipio", "students", "taxa_alfabetizacao"]
    scratch_before = set(Path(get_scratch_root(spark)).glob("*"))

    job = deliver(
        "rates", data_dir, event(1, student(1, 800.0, id_municipio=OTHER_TOWN), 1)
    )
    assert collect_sorted(job.read(), *columns) == [
        (TOWN, 1, None),
        (OTHER_TOWN, 2, 50.0),
    ]
    job = deliver("rates", data_dir, event(2, student(2), 2, operacao="delete"))
    assert collect_sorted(job.read(), *columns) == [(OTHER_TOWN, 2, 50.0)]
    assert set(Path(get_scratch_root(spark)).glob("*")) == scratch_before


def test_extreme_weights_are_added_and_retracted_without_precision_loss(
    make_data, deliver
):
    low_weight_students = [
        student(1, 800.0, peso_aluno=1e-19),
        student(2, 700.0, peso_aluno=3e-19),
    ]
    data_dir = make_data(alunos=low_weight_students)
    scores_and_weights = {
        3: (800.0, 1.7e308),
        4: (700.0, 1.7e308),
        5: (800.0, 1e20),
        6: (700.0, 5e-324),
    }
    upserts = [
        event(n, student(n, score, peso_aluno=w), 1)
        for n, (score, w) in scores_and_weights.items()
    ]
    assert deliver(
        "rates", data_dir, *upserts
    ).read().first().taxa_alfabetizacao == pytest.approx(50)
    deletes = [event(10 + n, student(n), 2, operacao="delete") for n in (3, 4, 5)]
    assert deliver(
        "rates", data_dir, *deletes
    ).read().first().taxa_alfabetizacao == pytest.approx(25)


def test_corrected_layer_matches_full_rebuild(spark, lake, make_data, refine):
    def revision_message(
        message_id: int, municipality_id: str, target_year: int
    ) -> dict:
        fields = {
            "id_municipio": municipality_id,
            "rede": "Municipal",
            "safra": 2023,
            "ano_meta": target_year,
        }
        return message(message_id, json.dumps(fields | {"meta": 80}))

    moved_student = student(1, id_municipio=OTHER_TOWN)
    new_result = result(TOWN, 70.0, 2025)
    target_overrides = {"nivel_alfabetizacao": None, "taxa_alfabetizacao": None}
    raw = FolderSource(
        spark,
        make_data(
            alunos=[student(1), student(1), student(2), student(None)],
            municipios=[result(TOWN), result(OTHER_TOWN), result(THIRD_TOWN)],
            metas_municipios=[target(TOWN, **target_overrides)],
            eventos_aluno=[
                event(1, moved_student, 2),
                event(2, student(2), 1, operacao="delete"),
            ]
            * 2,
            eventos_indicador=[
                event(1, new_result, 1),
                event(2, result(THIRD_TOWN), 1, operacao="delete"),
                event(3, result(None), 1),
            ],
            mensagens_metas=[revision_message(1, TOWN, 2025), message(2, "{")],
        ),
    )
    rebuilt = refine(
        alunos=[moved_student, student(None)],
        municipios=[result(TOWN), result(OTHER_TOWN), new_result],
        metas_municipios=[
            target(TOWN, meta_alfabetizacao_2025=80.0, **target_overrides)
        ],
    )
    layer = CorrectedLayer(raw, lake)
    layer.refresh(lambda job, feed: job.backfill(raw.path(feed), batches=2))
    for table in SILVER_TABLES:
        assert collect_sorted(layer.read(table)) == collect_sorted(rebuilt.read(table))
    jobs = layer.students, layer.results, layer.targets
    row_counts = [
        (job.landed.read().count(), job.quarantine.read().count()) for job in jobs
    ]
    assert row_counts == [(2, 0), (3, 1), (2, 1)]

    silver_files = lake.read(SILVER_TABLES[0]).inputFiles()
    CorrectedLayer(raw, lake).refresh(
        lambda job, feed: job.backfill(raw.path(feed), batches=2)
    )
    assert lake.read(SILVER_TABLES[0]).inputFiles() == silver_files
    streamed_gold = [collect_sorted(lake.read(table)) for table in GOLD_TABLES]
    build_gold(raw, rebuilt, lake)
    assert streamed_gold == [collect_sorted(lake.read(table)) for table in GOLD_TABLES]


def test_attainment_change_is_retracted_when_reverted(make_data, deliver):
    data_dir = make_data(
        municipios=[result(TOWN, 50.0)], metas_municipios=[target(TOWN, 60.0)]
    )
    changes_df = deliver("verdicts", data_dir, event(1, result(TOWN, 60.0), 1)).read()
    assert collect_sorted(changes_df) == [(TOWN, 1, 60.0, 50.0, 60.0, False, True)]
    assert (
        deliver("verdicts", data_dir, event(2, result(TOWN, 55.0), 1)).read().isEmpty()
    )


def test_landing_partitions_by_received_date_and_preserves_snapshots(
    loaded_lake, sound_data, deliver
):
    bronze_dir = Path(loaded_lake.path(BRONZE))
    snapshot_files = set(bronze_dir.rglob("*.parquet"))
    deliver(
        "landing",
        sound_data,
        event(1, result(), 0, received=31),
        event(2, result(None), 1),
    )
    all_files = set(bronze_dir.rglob("*.parquet"))
    assert snapshot_files < all_files
    assert {
        str(path.parent.relative_to(bronze_dir)) for path in all_files - snapshot_files
    } == {
        "streaming/eventos_indicador/landing_date=2025-03-02",
        "streaming/eventos_indicador/landing_date=2025-04-01",
    }


def test_strict_parsing_quarantines_malformed_messages_without_failing(
    empty_data, deliver
):
    fields = {"id_municipio": TOWN, "rede": "Pública", "safra": 2025, "ano_meta": 2026}

    def body(suffix: str = "", **overrides) -> str:
        return json.dumps(fields | overrides)[:-1] + suffix + "}"

    # Synthetic message bodies, most of them intentionally malformed.
    bodies_by_status = {
        "empty": [None, "", "   "],
        "not_an_object": [
            *("\t", "null", "12", '"text"', "\x00", "{'a': 1}", "[" * 5000),
            *(body()[:-1], f"[{body()}]", body() + body(), body() + "]", body() + ",1"),
            *(
                body(","),
                body(', "meta": NaN'),
                body(', "meta": 01'),
                body(', "nota": "\n"'),
            ),
        ],
        "bad_field": [
            *(
                "{}",
                body().replace("safra", "SAFRA"),
                body(id_municipio=3500001),
                body(rede=None),
            ),
            *(
                body(safra="2025"),
                body(safra=2025.0),
                body(safra=2**31),
                body(ano_meta=True),
            ),
            *(body(meta="60"), body(meta=[60]), body(', "meta": 1e999'), body(rede={})),
        ],
        "accepted": [
            *(
                body(),
                f" \n{body()}\r\n",
                body(meta=None),
                body(meta=130),
                body(meta=10**40),
            ),
            *(
                body(', "meta": 6.5e1'),
                body(nota="😀" * 9000),
                body(', "n": 1, "n": [{}]'),
            ),
        ],
    }
    expected = [
        (status, text) for status, texts in bodies_by_status.items() for text in texts
    ]
    messages = (
        message(message_id, text) for message_id, (_, text) in enumerate(expected)
    )
    job = deliver("messages", empty_data, *messages)

    parsed = collect_sorted(job.read())
    assert [
        (row[1], text) for row, (_, text) in zip(parsed, expected, strict=True)
    ] == expected
    target_rates = [None, None, None, 130.0, 1e40, 65.0, None, None]
    assert [row[2:] for row in parsed[-8:]] == [
        (*fields.values(), rate) for rate in target_rates
    ]
    assert {row[2:] for row in parsed[:-8]} == {(None,) * 5}
    quarantined = collect_sorted(
        job.quarantine.read(), "id_mensagem", "status", "corpo"
    )
    assert [row[1:] for row in quarantined] == expected[:-8]


def test_backfill_runs_in_multiple_micro_batches(spark, lake, small_data):
    queries.stream_feed_monitor(spark, small_data, lake)
    assert (
        len(list(Path(JOBS["monitor"](lake).checkpoint, "commits").glob("[0-9]*"))) == 3
    )


def test_backfill_reads_archive_in_place_when_it_has_enough_files(lake, tmp_path):
    for file_index in range(4):
        path = tmp_path / "archive" / f"{file_index}.parquet"
        write_rows(path, "eventos_indicador", [event(file_index, result(), 0)])
    job = JOBS["monitor"](lake)
    assert collect_sorted(job.backfill(str(tmp_path / "archive")), "event_count") == [
        (4,)
    ]
    assert not Path(job.checkpoint, "archive").exists()


def test_backfill_is_idempotent(spark, lake, awkward_data):
    queries.stream_feed_monitor(spark, awkward_data, lake)
    rerun_df = queries.stream_feed_monitor(spark, awkward_data, lake)
    assert_matches_sql(
        rerun_df, get_equivalent_sql(queries.stream_feed_monitor), awkward_data
    )
