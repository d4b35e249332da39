"""Order-dependent operations on groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.operators.frames import alias_columns
from cartilha.operators.joins import join_null_safe
from cartilha.sources.scratch import materialize


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key, with nulls sorting lowest.

    Partial aggregation reduces each key to one row per task before the shuffle, so hot keys add no
    cost. Ties are broken by the remaining columns, which keeps retries deterministic.
    """
    tiebreakers = [column for column in rows.columns if column not in (*key, *order)]
    max_rows = rows.groupBy(*key).agg(
        F.max(F.struct(*order, *tiebreakers)).alias("_winner")
    )
    return max_rows.select(
        *(name if name in key else f"_winner.{name}" for name in rows.columns)
    )


def add_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals and lead values within each group.

    ``totals`` maps output columns to the expressions to sum, including the current row.
    ``following`` maps output columns to the source columns to read from the next row. ``order`` is
    ascending, nulls first, and must be unique within a group.

    A plain window would send a whole group to one task. Instead, rows are range-partitioned into
    slices of similar size and the window runs within each slice. Groups that span slices get their
    offsets and boundary lead values from a summary with one row per slice.
    """
    following = following or {}
    # Range boundaries are sampled, so materialize to give both consumers the same slices.
    range_partitioned = rows.repartitionByRange(*group, *order)
    sliced = materialize(range_partitioned.withColumn("_slice", F.spark_partition_id()))
    slice_key = [*group, "_slice"]
    slice_window = Window.partitionBy(*slice_key).orderBy(*order)
    cumulative_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    new_columns = {
        name: F.sum(expr).over(cumulative_window)
        + F.coalesce(f"_carried.{name}", F.lit(0))
        for name, expr in totals.items()
    }
    is_last_in_slice = F.lead("_slice").over(slice_window).isNull()
    for name, column in following.items():
        next_slice_value = F.when(is_last_in_slice, F.col(f"_carried.{name}"))
        new_columns[name] = next_slice_value.otherwise(
            F.lead(column).over(slice_window)
        )
    # At most two rows per slice are broadcast: only its first and last groups can span slices.
    offsets = F.broadcast(
        _compute_slice_offsets(sliced, group, order, totals, following)
    )
    joined = join_null_safe(sliced, offsets, slice_key, "left")
    return joined.withColumns(new_columns).drop("_slice", "_carried")


def _compute_slice_offsets(
    sliced: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
    following: Mapping[str, str],
) -> DataFrame:
    """Compute preceding totals and next-row values for each slice of a multi-slice group."""
    group_window = Window.partitionBy(*group).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    boundary_exprs = {
        name: F.sum(F.sum(expr)).over(preceding_window) for name, expr in totals.items()
    }
    for name, column in following.items():
        boundary_exprs[name] = F.lead(F.min_by(column, F.struct(*order))).over(
            group_window
        )
    summary = sliced.groupBy(*group, "_slice").agg(
        F.count("_slice").over(Window.partitionBy(*group)).alias("_slices"),
        F.struct(*alias_columns(**boundary_exprs)).alias("_carried"),
    )
    return summary.filter(F.col("_slices") > 1).drop("_slices")


def add_global_row_number(
    rows: DataFrame, output_col: str, *order: Column
) -> DataFrame:
    """Add a one-based row number by a unique, ascending order, avoiding a single-partition sort."""
    keyed = rows.withColumns({"_all": F.lit(0), "_order": F.struct(*order)})
    return add_running_totals(keyed, ["_all"], ["_order"], {output_col: F.lit(1)}).drop(
        "_all", "_order"
    )
