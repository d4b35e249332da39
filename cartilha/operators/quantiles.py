"""Exact weighted quantiles using iterative histogram refinement instead of a full sort."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.operators.frames import explode_records, alias_columns, union_all
from cartilha.operators.joins import broadcast_if_small, join_null_safe, look_up
from cartilha.sources.scratch import materialize

BINS = 1024
MAX_SORT_ROWS = 32_768

QuantileTargets = Mapping[str, Callable[[Column], Column]]


def compute_weighted_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: Column,
    weight: Column,
    goals: QuantileTargets,
    usual_range: tuple[float, float],
    num_bins: int = BINS,
    max_sort_rows: int = MAX_SORT_ROWS,
    roll_up: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``row_count`` and the weighted quantiles defined by ``goals`` for each group.

    Each function in ``goals`` maps the group's total weight to a target. The quantile is the
    lowest value whose inclusive cumulative weight reaches that target. Values must be non-null and
    weights positive.

    One scan builds a histogram over ``usual_range`` to locate each quantile's bin; values outside
    the range are still handled exactly. Only rows in those bins are processed further, using finer
    histograms until each target bin holds a single value. No task sorts more than
    ``max_sort_rows`` values per quantile, regardless of group size.

    ``roll_up`` replaces group columns, for example by exploding a state into state and country.
    The initial histograms of these groups are merged from those of their subgroups.
    """
    df = df.select(*group, *alias_columns(value=value, weight=weight))
    low, high = (F.lit(float(bound)) for bound in usual_range)
    histogram = _build_histogram(
        df, group, F.width_bucket("value", low, high, num_bins)
    )
    if roll_up:
        df = df.withColumns(roll_up)
        histogram = _merge_histograms(histogram.withColumns(roll_up), group)
    target_bins = _find_initial_bins(histogram, group, goals)
    resolved = []
    while True:
        target_bins = materialize(target_bins)
        resolved.append(target_bins.filter(F.col("low") == F.col("high")))
        multi_value_bins = target_bins.filter(F.col("low") < F.col("high"))
        max_bin_rows = multi_value_bins.agg(F.max("rows")).first()[0]
        if max_bin_rows is None:
            break
        unresolved = multi_value_bins.drop("rows").withColumnsRenamed(
            {"low": "start", "high": "end"}
        )
        df = _filter_rows_in_bins(df, unresolved, group)
        if max_bin_rows <= max_sort_rows:
            resolved.append(_refine_bins(df, unresolved, group, split=F.col("value")))
            break
        grouped_by_value = df.groupBy(*group, "start", "end", "value")
        df = materialize(grouped_by_value.agg(F.sum("weight").alias("weight")))
        # Halve the operands so the range width cannot overflow.
        sub_bin = F.width_bucket(
            *(F.col(name) / 2 for name in ("value", "start", "end")), num_bins
        )
        target_bins = _refine_bins(
            df, unresolved, group, split=F.coalesce(sub_bin, "value")
        )

    quantiles = (
        F.max(F.when(F.col("goal") == name, F.col("low"))).alias(name) for name in goals
    )
    return union_all(resolved).groupBy(*group, "row_count").agg(*quantiles)


def _find_initial_bins(
    histogram: DataFrame, group: Sequence[str], goals: QuantileTargets
) -> DataFrame:
    """Locate each quantile's bin in the histogram of the full group."""
    group_window = Window.partitionBy(*group)
    totals = alias_columns(
        row_count=F.sum("rows").over(group_window),
        total=F.sum("weight").over(group_window),
    )
    targets = (
        {"goal": F.lit(name), "need": target_fn(F.col("total"))}
        for name, target_fn in goals.items()
    )
    return _select_target_bins(
        histogram.select("*", *totals).select("*", explode_records(targets)), group
    )


def _filter_rows_in_bins(
    df: DataFrame, unresolved: DataFrame, group: Sequence[str]
) -> DataFrame:
    values = df.select(*group, "value", "weight")
    ranges = unresolved.select(*group, "start", "end").distinct()
    joined = look_up(values, ranges, group, "inner", nulls_match=True)
    return joined.filter(F.col("value").between(F.col("start"), F.col("end")))


def _refine_bins(
    df: DataFrame, unresolved: DataFrame, group: Sequence[str], split: Column
) -> DataFrame:
    """Subdivide each quantile's current bin and select the sub-bin that contains it."""
    parent_bin_key = [*group, "start"]
    histogram = _build_histogram(df, parent_bin_key, split)
    return _select_target_bins(
        join_null_safe(histogram, broadcast_if_small(unresolved), parent_bin_key), group
    )


def _build_histogram(df: DataFrame, group: Sequence[str], split: Column) -> DataFrame:
    return df.groupBy(*group, split.alias("bin")).agg(
        *alias_columns(
            low=F.min("value"),
            high=F.max("value"),
            rows=F.count("*"),
            weight=F.sum("weight"),
        )
    )


def _merge_histograms(histograms: DataFrame, group: Sequence[str]) -> DataFrame:
    return histograms.groupBy(*group, "bin").agg(
        *alias_columns(
            low=F.min("low"),
            high=F.max("high"),
            rows=F.sum("rows"),
            weight=F.sum("weight"),
        )
    )


def _select_target_bins(candidates: DataFrame, group: Sequence[str]) -> DataFrame:
    """Select each quantile's bin and compute the target weight remaining within it.

    This is the last bin whose preceding cumulative weight is below the target.
    """
    preceding_window = (
        Window.partitionBy(*group, "goal")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_weight = F.col("below")
    eligible_bins = candidates.withColumn(
        "below", F.sum("weight").over(preceding_window)
    ).filter(preceding_weight.isNull() | (preceding_weight < F.col("need")))
    remaining_weight = (F.col("need") - F.coalesce(preceding_weight, F.lit(0))).alias(
        "need"
    )
    last_bin = F.max(F.struct("low", "high", "rows", remaining_weight)).alias("bin")
    quantile_key = [*group, "goal", "row_count"]
    return (
        eligible_bins.groupBy(*quantile_key)
        .agg(last_bin)
        .select(*quantile_key, "bin.*")
    )
