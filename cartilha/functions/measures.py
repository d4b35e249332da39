"""Aggregates and ratios. Division by zero returns null, even in ANSI mode."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    return F.try_divide(100.0 * _as_column(numerator), denominator)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over rows matching ``where``, returning 0 instead of null if none match."""
    filtered_value = (
        _as_column(value) if where is None else F.when(where, _as_column(value))
    )
    return F.coalesce(F.sum(filtered_value), F.lit(0))


def mean(value: Column | str) -> Column:
    """Return the mean, clamped to the minimum and maximum input values.

    The floating-point mean of three copies of 0.1 is not 0.1. Without clamping, duplicate rows
    could cause a rate that equals its target to miss it.
    """
    return F.least(F.greatest(F.avg(value), F.min(value)), F.max(value))


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Return the weighted mean over rows where both value and weight are non-null."""
    value = _as_column(value)
    weight = _as_column(weight)
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def weighted_percent(condition: Column, weight: Column | str) -> Column:
    """Return the weighted percentage of rows where ``condition`` is true."""
    return percent(total(weight, where=condition), F.sum(weight))


def clamp(value: Column | str, bounds: tuple[float, float]) -> Column:
    """Clamp ``value`` to ``bounds``, preserving nulls."""
    value, (low, high) = _as_column(value), bounds
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def value_in_year(value: Column | str, year: int) -> Column:
    """Return ``value`` for rows in ``year``, else null, so one aggregation can compare years."""
    return F.when(F.col("ano") == year, _as_column(value))


def previous_year_value(value: str, series: str) -> Column:
    """Return the value for ``ano`` minus 1. Assumes one row per series and year."""
    return F.max(value).over(
        Window.partitionBy(series).orderBy("ano").rangeBetween(-1, -1)
    )
