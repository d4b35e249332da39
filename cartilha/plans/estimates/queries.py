"""Statistical jobs that run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.plans.estimates import adjustment, sketches
from cartilha.plans.silver.refinery import Refinery
from cartilha.sources.lake import Lake


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct students and schools per state and year, as a cheap coverage check."""
    return sketches.approx_coverage_counts(Refinery.of(spark, data_dir).students())


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate student score quantiles by municipality and year."""
    return sketches.approx_score_quantiles(
        Refinery.of(spark, data_dir).students(located=False)
    )


def absence_calibrated_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust literacy rates for absence by calibrating weights to enrollment totals."""
    return adjustment.calibrate_rates_for_absence(
        Refinery.of(spark, data_dir).students()
    )


def booklet_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test booklet difficulty, controlling for school effects."""
    return adjustment.estimate_booklet_effects(
        Refinery.of(spark, data_dir).students(located=False)
    )
