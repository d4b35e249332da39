"""Forecast municipal literacy rates from the previous year's data."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.domain import RATE_RANGE, REPORT_YEAR
from cartilha.functions.measures import clamp
from cartilha.operators.frames import alias_columns
from cartilha.operators.ordering import greatest_per_key
from cartilha.plans.gold.features import GRAIN
from cartilha.plans.models.examples import (
    build_profiles_for_years,
    build_feature_columns,
    with_next_rate,
)
from cartilha.plans.models.learning import assign_folds
from cartilha.plans.models.ridge import FoldStatistics
from cartilha.sources import files
from cartilha.sources.lake import GOLD, Lake

log = logging.getLogger(__name__)


def _build_training_examples(
    results: DataFrame, students: DataFrame, year: int
) -> DataFrame:
    return with_next_rate(
        build_profiles_for_years(results, students, year - 1), results
    ).dropna(subset="next_rate")


def _compute_fold_statistics(
    examples: DataFrame, extra_features: Sequence[Column] = ()
) -> FoldStatistics:
    return FoldStatistics(
        examples,
        [*build_feature_columns(), *extra_features],
        clamp("next_rate", RATE_RANGE),
    )


def _predict_out_of_fold_rate(
    fold_stats: FoldStatistics, enriched: bool = False
) -> Column:
    rate = fold_stats.cross_fit(
        len(build_feature_columns()), F.col("taxa_alfabetizacao"), try_others=enriched
    )
    min_rate, max_rate = RATE_RANGE
    return F.least(F.greatest(rate, F.lit(min_rate)), F.lit(max_rate))


def _select_rates_and_predictions(
    examples: DataFrame, year: int, **predictions: Column
) -> DataFrame:
    rates = {
        f"taxa_{year - 1}": F.col("taxa_alfabetizacao"),
        f"taxa_{year}": F.col("next_rate"),
    }
    return examples.select(
        "id_municipio",
        *alias_columns(**rates),
        "fold_number",
        *alias_columns(**predictions),
    )


def forecast_rates(
    results: DataFrame, students: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Return an out-of-fold prediction of each municipality's literacy rate in ``year``."""
    examples = assign_folds(
        _build_training_examples(results, students, year), "id_municipio"
    )
    return _select_rates_and_predictions(
        examples,
        year,
        predicted_rate=_predict_out_of_fold_rate(_compute_fold_statistics(examples)),
    )


def forecast_with_external_sources(
    results: DataFrame,
    students: DataFrame,
    sources: Mapping[str, DataFrame],
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Forecast rates with and without external features, using the same folds for both.

    Each source has ``id_municipio``, ``ano`` and numeric columns. Censuses are not annual, so each
    municipality is joined to its latest source record before ``year``. Unmatched municipalities
    are kept and their features mean-imputed. External features are used only if they significantly
    reduce the error within the training folds; otherwise the forecast equals the baseline.
    """
    examples = _build_training_examples(results, students, year)
    extra_features = []
    for source_name, source_df in sources.items():
        column_mapping = {
            column: f"{source_name}_{column}"
            for column in source_df.columns
            if column not in GRAIN
        }
        latest_df = greatest_per_key(
            source_df.filter(F.col("ano") < year), ["id_municipio"], ["ano"]
        )
        renamed_df = latest_df.drop("ano").withColumnsRenamed(column_mapping)
        examples = examples.join(renamed_df, "id_municipio", "left")
        extra_features += [
            F.col(column).cast("double") for column in column_mapping.values()
        ]

    examples = assign_folds(examples, "id_municipio")
    fold_stats = _compute_fold_statistics(examples, extra_features)
    baseline_rate = _predict_out_of_fold_rate(fold_stats)
    enriched_rate = _predict_out_of_fold_rate(fold_stats, enriched=True)
    return _select_rates_and_predictions(
        examples, year, baseline_rate=baseline_rate, predicted_rate=enriched_rate
    )


def build_context_features(context: DataFrame) -> DataFrame:
    """Build external features from the municipal context: log amounts and clamped percentages."""
    log_amounts = (
        F.log(name).alias(name)
        for name in ("enrolled", "populacao", "renda_per_capita")
    )
    pct_columns = [name for name in context.columns if name.endswith("_pct")]
    clamped_percentages = (clamp(name, RATE_RANGE).alias(name) for name in pct_columns)
    return context.select(*GRAIN, *log_amounts, *clamped_percentages)


def publish_forecast(
    forecast: DataFrame, lake: Lake, table_name: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Save a forecast and report its held-out mean absolute error against two naive baselines."""
    saved_df = lake.save(forecast, GOLD, "models", table_name)
    actual = F.col(f"taxa_{year}")
    predictions = {
        column: F.col(column) for column in saved_df.columns if column.endswith("_rate")
    }
    predictions |= {
        "same_as_year_before": F.col(f"taxa_{year - 1}"),
        "overall_mean": F.col("mean"),
    }
    mae_exprs = {
        name: F.avg(F.abs(rate - actual)) for name, rate in predictions.items()
    }
    with_mean_df = saved_df.withColumn("mean", saved_df.agg(F.avg(actual)).scalar())
    report = {
        "mean_absolute_error": with_mean_df.agg(*alias_columns(**mae_exprs))
        .first()
        .asDict()
    }
    log.info("Held-out error of %s: %s", table_name, report)
    path = lake.path(
        GOLD, "models", "reports", f"{table_name}-{files.utc_timestamp()}.json"
    )
    files.write_json(lake.spark, path, report)
    return saved_df
