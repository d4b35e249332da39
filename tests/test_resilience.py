"""Results must not change when executors and their shuffle output are lost."""

import pytest

from cartilha.operators import joins
from cartilha.registry import QUERIES
from tests.comparison import assert_same_rows, to_arrow
from tests.executors import run_with_shuffle_loss


@pytest.mark.parametrize(
    "name", ["silver_target_vs_result", "indicator_version_history"]
)
def test_results_are_unchanged_after_shuffle_loss(
    spark, awkward_data, configure, monkeypatch, name
):
    expected = to_arrow(QUERIES[name](spark, awkward_data))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    actual = run_with_shuffle_loss(
        spark, lambda: to_arrow(QUERIES[name](spark, awkward_data))
    )
    assert_same_rows(actual, expected)
