from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartilha.llm import mixing
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, frame, count_rows_by, tokenize


def source(
    name: str | None, n_docs: int, words_per_doc: int, first_id: int
) -> list[tuple]:
    return [(first_id + n, "word " * words_per_doc, name) for n in range(n_docs)]


ROWS = [
    *source("Z", 600, 10, 0),
    *source("a", 10, 10, 1000),
    *source("é", 100, 10, 2000),
    *[(3000, "word " * 10, None)] * 290,
    *source("😀", 3, 0, 4000),
]


@pytest.fixture(scope="module")
def plan(spark) -> list:
    return mixing.plan_mix(frame(spark, ROWS), mixing.cyclic_weights()).collect()


def test_excess_budget_is_redistributed_until_targets_are_feasible(plan):
    # Weights are 1, 2, 3, 1 and 2 (null source). Once "a" and "é" are capped, 6,700 words remain.
    targets = {"Z": 6700 / 3, "a": 300, "é": 3000, "😀": 0, None: 2 * 6700 / 3}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for name, target in targets.items():
        assert abs(sum(row.taken for row in plan if row.source == name) - target) <= 5


def test_full_epochs_are_allocated_before_sampling_remainder(plan):
    expected = {("Z", 0), ("Z", 1), ("a", 3), ("é", 3), ("😀", 0), (None, 1), (None, 2)}
    assert set(count_rows_by(plan, "source", "times")) == expected


def test_mix_repeats_rows_as_planned_regardless_of_partitioning(
    spark, plan, without_broadcasts
):
    docs_df = frame(spark, ROWS[::-1]).repartition(5)
    mixed_df = mixing.mix_sources(docs_df, mixing.cyclic_weights())
    assert mixed_df.columns == docs_df.columns
    expected = Counter((row.doc_id,) for row in plan for _ in range(row.times))
    assert count_rows_by(mixed_df.collect(), "doc_id") == expected


def test_sampling_is_weighted_by_quality(spark):
    quality = F.expr("array(1D, 4D, null, double('nan'))[int(doc_id % 4)]")
    docs_df = frame(spark, source("a", 8000, 1, 0) + source("unlisted", 2000, 1, 8000))
    plan_df = mixing.plan_mix(
        docs_df, mixing.fixed_weights({"a": 1}), quality, budget_share=0.1
    )
    sample_counts = Counter(
        row.doc_id % 4 for row in plan_df.filter("taken > 0").collect()
    )
    # A sampling key cutoff t selects fractions 1 - exp(-t) and 1 - exp(-4t): 229 and 771 of 2,000 each.
    assert (
        sample_counts == pytest.approx({0: 229, 1: 771}, abs=40)
        and sample_counts.total() == 1000
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []])
def test_handles_edge_case_rows_and_empty_input(spark, rows):
    plan = mixing.plan_mix(frame(spark, rows), mixing.cyclic_weights()).collect()
    assert count_rows_by(plan, "doc_id", "size") == Counter(
        (doc_id, len(tokenize(text))) for doc_id, text, _ in rows
    )
    assert all(0 <= row.taken <= 3 * row["size"] for row in plan)
