"""Tests for the bucketed storage layout of the live rates job's seed aggregates."""

from pyspark.sql import functions as F

from cartilha.sources.readers import FolderSource
from cartilha.streaming import live_rates
from tests.builders import event, student


def test_bucket_size_is_bounded_with_many_students_and_duplicates(
    spark, lake, make_data, monkeypatch
):
    monkeypatch.setattr(live_rates, "STUDENTS_PER_BUCKET", 100)
    rows = [student(n) for n in range(2000)] + [student(1)] + [student(0)] * 1000
    events = [event(n, student(n), 0, operacao="delete") for n in (0, 1)]
    source = FolderSource(spark, make_data(alunos=rows, eventos_aluno=events))
    job = live_rates.LiveRates(lake)
    job.seed(source)
    rows_per_file_df = (
        spark.read.parquet(job.path("starting_sums"))
        .groupBy(F.input_file_name())
        .count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] <= 100
    assert [
        row.students for row in job.backfill(source.path("eventos_aluno"), 1).collect()
    ] == [1998]
