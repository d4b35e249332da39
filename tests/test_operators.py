"""Tests for the generic operators against brute-force results on synthetic data."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartilha.operators import duplicates
from cartilha.operators.checksum import compute_fingerprint
from cartilha.operators.conform import conform_to_schema, detect_schema_drift
from cartilha.operators.duplicates import flag_duplicate_keys
from cartilha.operators.fixed_point import ConvergenceError, solve_fixed_point
from cartilha.operators.frames import create_literal_df
from cartilha.operators.joins import is_broadcastable, look_up
from cartilha.operators.layout import repartition_for_write
from cartilha.operators.ordering import (
    greatest_per_key,
    add_global_row_number,
    add_running_totals,
)
from cartilha.operators.quantiles import compute_weighted_quantiles
from cartilha.sources.schemas import DOUBLE, INT, TEXT, schema
from cartilha.sources.scratch import materialize
from tests.comparison import sort_nulls_first, collect_sorted

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_conform_reorders_casts_adds_and_drops_columns(spark):
    df = create_literal_df(
        spark, [("x", "7", 3.0)], schema(**{"a.b": TEXT}, n=TEXT, code=DOUBLE)
    )
    conformed_df = conform_to_schema(df, schema(code=TEXT, absent=DOUBLE, n=INT))
    assert conformed_df.dtypes == [
        ("code", "string"),
        ("absent", "double"),
        ("n", "int"),
    ]
    assert collect_sorted(conformed_df) == [("3", None, 7)]


def test_schema_drift_counts_values_lost_by_conforming(spark):
    rows = [(1, "7", "x"), (None, "seven", None), (3, None, "")]
    df = create_literal_df(spark, rows, schema(same=INT, n=TEXT, **{"new one": TEXT}))
    assert collect_sorted(
        detect_schema_drift(df, schema(same=INT, n=INT, gone=TEXT))
    ) == [
        ("gone", "string", None, "missing", 0, 0),
        ("n", "int", "string", "retyped", 2, 1),
        ("new one", None, "string", "extra", 2, 2),
        ("same", "int", "int", "same", 2, 0),
    ]


def test_checksum_ignores_only_row_order(spark):
    def compute_checksum(*rows: tuple, names: str = "ab") -> str:
        row_schema = schema(**dict.fromkeys(names, TEXT))
        return compute_fingerprint(create_literal_df(spark, rows, row_schema)).checksum

    row_a, row_b = ("x", None), ("y", "z")
    assert compute_checksum(row_a, row_b) == compute_checksum(row_b, row_a)
    checksums = [
        compute_checksum(),
        compute_checksum(row_a, row_b),
        compute_checksum(row_a, row_a, row_a, row_b),
        compute_checksum(row_a, row_a, row_b, row_b),
        compute_checksum((None, "x"), row_b),
        compute_checksum(("x", ""), row_b),
        compute_checksum(row_a, ("yz", "")),
        compute_checksum(("x", "z"), ("y", None)),
        compute_checksum(row_a, row_b, names="ac"),
    ]
    assert len(set(checksums)) == len(checksums)


def test_null_keys_are_flagged_as_duplicates(spark):
    df = create_literal_df(
        spark, [(None, 1), (None, 2), ("a", 3)], schema(key=TEXT, n=INT)
    )
    flagged_df = flag_duplicate_keys(df, ["key"], "repeated")
    assert collect_sorted(flagged_df) == [
        (None, 1, True),
        (None, 2, True),
        ("a", 3, None),
    ]


@pytest.mark.parametrize(
    ("how", "nulls_match"),
    [
        ("inner", False),
        ("left", False),
        ("left", True),
        ("left_semi", False),
        ("left_anti", False),
    ],
)
def test_salted_join_matches_broadcast_join(spark, how, nulls_match):
    join_key = F.expr("CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN NULL ELSE id END").alias(
        "key"
    )
    df = spark.range(3000, numPartitions=6).select(join_key, "id")
    lookup_df = spark.range(0, 1000, 2).selectExpr(
        "nullif(id, 0) AS key", "-id AS value"
    )
    assert not is_broadcastable(lookup_df) and is_broadcastable(materialize(lookup_df))
    salted_rows, broadcast_rows = (
        collect_sorted(look_up(df, right_df, ["key"], how, nulls_match))
        for right_df in (lookup_df, materialize(lookup_df))
    )
    assert salted_rows == broadcast_rows != []


def test_repartition_for_write_splits_only_large_groups_of_duplicates(spark, configure):
    configure(NO_COALESCING | {"spark.sql.shuffle.partitions": "64"})
    state = F.when(F.col("id") % 1000 == 0, "rare").alias("state")
    df = spark.range(1_000_000, numPartitions=8).select(state)
    sizes = collect_sorted(
        repartition_for_write(df, ["state"])
        .groupBy("state", F.spark_partition_id())
        .count()
    )
    task_counts = Counter(state for state, *_ in sizes)
    assert (
        sum(size for *_, size in sizes) == 1_000_000
        and task_counts["rare"] == 1 < task_counts[None]
    )


def test_greatest_per_key_ranks_nulls_lowest_and_breaks_ties(spark):
    rows = [
        ("a", None, 9),
        ("a", 1, None),
        (None, 2, 1),
        (None, 2, 5),
        ("b", None, None),
    ]
    df = create_literal_df(spark, rows, schema(key=TEXT, rank=INT, other=INT))
    greatest_df = greatest_per_key(df, ["key"], ["rank"])
    assert collect_sorted(greatest_df) == [
        (None, 2, 5),
        ("a", 1, None),
        ("b", None, None),
    ]


def test_running_totals_accumulate_across_partitions(spark, configure):
    configure(NO_COALESCING)
    rng = random.Random(1)
    groups = rng.choices(["hot", None, "a", "b"], [60, 30, 9, 1], k=400)
    rows = [
        (group, n, rng.randrange(5), rng.choice([None, n]))
        for n, group in enumerate(groups)
    ]
    expected = []
    for group in set(groups):
        _, sort_keys, amounts, notes = zip(*(row for row in rows if row[0] == group))
        expected += zip(sort_keys, accumulate(amounts), [*notes[1:], None])

    row_schema = schema(group=TEXT, turn=INT, amount=INT, note=INT)
    unordered_df = create_literal_df(spark, rng.sample(rows, len(rows)), row_schema)
    sum_cols = {"sum": F.col("amount")}
    lead_cols = {"next": "note"}
    totals_df = add_running_totals(
        unordered_df, ["group"], ["turn"], sum_cols, lead_cols
    )
    assert collect_sorted(totals_df, "turn", "sum", "next") == sort_nulls_first(
        expected
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure(NO_COALESCING)
    ranked_df = add_global_row_number(spark.range(300), "place", -F.col("id"))
    assert collect_sorted(ranked_df) == [(value, 300 - value) for value in range(300)]


@pytest.mark.parametrize("bins", [4, 1024])
def test_weighted_quantiles_are_exact(spark, bins):
    rng = random.Random(2)
    probabilities = (0.0, 0.25, 0.5, 1.0)
    values = {
        "spread": [rng.uniform(0, 100) for _ in range(300)],
        "crowded": [50 + rng.random() * 1e-9 for _ in range(300)],
        "outside": [-1e308, 1e308, *(rng.uniform(-1e6, 1e6) for _ in range(50))],
        "tiny": [0.0, 5e-324] * 10,
        None: [7.0] * 200 + [8.0],
    }
    rows = [
        (group, x, rng.choice([0.5, 1.0, 8.0]))
        for group in values
        for x in values[group]
    ]

    def brute_force_quantiles(group: str | None) -> tuple:
        sorted_values, weights = zip(
            *sorted(row[1:] for row in rows if row[0] == group)
        )
        indices = np.searchsorted(
            np.cumsum(weights), [p * sum(weights) for p in probabilities]
        )
        return group, len(sorted_values), *(sorted_values[i] for i in indices)

    df = create_literal_df(spark, rows, schema(group=TEXT, x=DOUBLE, w=DOUBLE))
    thresholds = {
        f"q{n}": lambda total, p=p: total * p for n, p in enumerate(probabilities)
    }
    value, weight = F.col("x"), F.col("w")
    actual_df = compute_weighted_quantiles(
        df, ["group"], value, weight, thresholds, (0, 100), bins, bins
    )
    assert collect_sorted(actual_df) == sort_nulls_first(
        map(brute_force_quantiles, values)
    )


def test_rollup_quantiles_match_quantiles_of_exploded_rows(spark):
    df = spark.range(900).selectExpr(
        "string(nullif(id % 3, 0)) part", "sqrt(id) x", "id % 5 w"
    )
    thresholds = {"third": lambda total: total / 3}
    args = ["part"], F.col("x"), F.col("w") + 1, thresholds, (0, 20), 4, 4
    rollup_cols = {"part": F.explode(F.array("part", F.lit("whole")))}
    rolled_up = collect_sorted(
        compute_weighted_quantiles(df, *args, roll_up=rollup_cols)
    )
    assert rolled_up == collect_sorted(
        compute_weighted_quantiles(df.withColumns(rollup_cols), *args)
    )
    assert sorted(count for _, count, _ in rolled_up) == [300, 300, 300, 900]


def test_duplicates_are_numbered_and_large_groups_span_partitions(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "COPIES_PER_TASK", 100)
    df = spark.range(1053).select(
        F.when(F.col("id") < 3, F.col("id") % 2).alias("value")
    )
    actual = collect_sorted(
        duplicates.number_duplicates(df).withColumn("task", F.spark_partition_id())
    )
    assert [row[:2] for row in actual] == [
        *((None, n) for n in range(1050)),
        (0, 0),
        (0, 1),
        (1, 0),
    ]
    assert max(Counter(partition_id for *_, partition_id in actual).values()) <= 600


def test_fixed_point_solver_accelerates_slow_convergence(spark):
    def apply_slow_step(df):
        return df.withColumn("value", 0.999 * F.col("value") + 0.001 * F.col("id"))

    solution_df = solve_fixed_point(
        spark.range(3), apply_slow_step, tolerance=1e-9, max_steps=8
    )
    assert dict(collect_sorted(solution_df)) == pytest.approx(
        {0: 0, 1: 1, 2: 2}, abs=1e-6
    )


def test_solver_raises_when_no_fixed_point_exists(spark):
    with pytest.raises(ConvergenceError):
        solve_fixed_point(
            spark.range(1),
            lambda df: df.withColumn("value", F.col("value") + 1),
            1e-9,
            3,
        )
