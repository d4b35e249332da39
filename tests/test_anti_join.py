"""Tests for anti joins against key sets too large to broadcast."""

from collections import Counter

import pytest

from cartilha.operators import joins
from cartilha.sources.corrected import MergeOnReadTable
from tests.shuffles import measure_shuffle_bytes


@pytest.fixture(autouse=True)
def as_if_large(configure, monkeypatch) -> None:
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


def test_uncorrected_rows_are_not_shuffled(spark, tmp_path):
    base_df = spark.range(40_000).selectExpr("id", "sha2(string(id), 512) AS value")
    cdc_exprs = (
        "timestamp_seconds(0) AS publicado_em",
        "id AS id_evento",
        "true AS deleted",
    )
    table = MergeOnReadTable(spark, str(tmp_path), ["id"])
    table.seed(base_df)
    table.merge(base_df.filter("id % 40 = 0").selectExpr("*", *cdc_exprs))
    current_df = table.read()
    rows, shuffle_bytes = measure_shuffle_bytes(spark, current_df.collect)
    assert sorted(row.id for row in rows) == [n for n in range(40_000) if n % 40]
    assert shuffle_bytes < 40_000 * 128 / 8


@pytest.mark.parametrize(("words", "kind"), [(1, "int"), (1000, "int"), (1000, "long")])
def test_handles_nulls_duplicates_mixed_types_and_saturated_filter(
    spark, monkeypatch, words, kind
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    df = spark.range(600).selectExpr("id", "int(nullif(id % 300, 0)) AS key")
    keys_df = spark.range(0, 600, 3).selectExpr(
        f"cast(nullif(id % 300, 0) AS {kind}) AS key"
    )
    expected = Counter(
        (n, n % 300 or None) for n in range(600) if n % 3 or n % 300 == 0
    )
    assert Counter(map(tuple, joins.anti_join_keys(df, keys_df).collect())) == expected
