"""Tests for the models, evaluated on held-out municipalities."""

import json
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartilha.plans.models import queries
from cartilha.plans.models.clusters import FEATURES
from cartilha.plans.models.forecast import (
    forecast_rates,
    forecast_with_external_sources,
)
from cartilha.plans.silver.refinery import Refinery
from tests.builders import result, student, target
from tests.comparison import collect_sorted


def mean_absolute_error(predicted, actual) -> float:
    return (predicted - actual).abs().mean()


def read_stored_column(lake, table_name: str, column: str) -> list:
    """Read one column of a stored model output, preserving file order."""
    paths = sorted(Path(lake.path("gold", "models", table_name)).glob("*.parquet"))
    return [
        value for path in paths for value in pq.read_table(path)[column].to_pylist()
    ]


def test_forecast_beats_naive_baselines_and_reports_mae(spark, lake, medium_data):
    forecast = queries.municipal_rate_forecast(spark, medium_data, lake).toPandas()
    mae = mean_absolute_error(forecast.predicted_rate, forecast.taxa_2024)
    assert (
        forecast.id_municipio.is_unique
        and forecast.predicted_rate.between(0, 100).all()
    )
    assert mae <= 0.6 * mean_absolute_error(
        forecast.taxa_2024.mean(), forecast.taxa_2024
    )
    assert mae < mean_absolute_error(forecast.taxa_2023, forecast.taxa_2024)

    fold_sizes = forecast.fold_number.value_counts()
    assert (
        sorted(fold_sizes.index) == [1, 2, 3, 4, 5]
        and fold_sizes.max() - fold_sizes.min() <= 1
    )
    (report_path,) = Path(lake.path("gold", "models", "reports")).glob("*.json")
    reported_mae = json.loads(report_path.read_text())["mean_absolute_error"]
    assert reported_mae["predicted_rate"] == pytest.approx(mae)


def test_forecast_has_no_label_leakage(spark, small_data):
    views = Refinery.of(spark, small_data)
    results = views.results(located=False)
    students = views.students(located=False)
    before = dict(
        collect_sorted(
            forecast_rates(results, students), "id_municipio", "predicted_rate"
        )
    )
    municipality_id = min(before)
    is_label_row = F.expr(f"id_municipio <=> '{municipality_id}' AND ano <=> 2024")
    rate = F.when(is_label_row, 0.0).otherwise(F.col("taxa_alfabetizacao"))
    altered_inputs = results.withColumn("taxa_alfabetizacao", rate), students.where(
        ~is_label_row
    )
    after = dict(
        collect_sorted(
            forecast_rates(*altered_inputs), "id_municipio", "predicted_rate"
        )
    )
    assert after[municipality_id] == pytest.approx(before[municipality_id], abs=1e-9)
    assert after != pytest.approx(before)


def test_external_features_use_latest_data_before_forecast_year(spark, refine):
    rng = np.random.default_rng(1)
    incomes = {f"35{i:05}": float(income) for i, income in enumerate(rng.random(60))}
    results = [
        result(municipality, 50 + rng.random(), 2023) for municipality in incomes
    ]
    results += [
        result(municipality, 30 + 40 * income)
        for municipality, income in incomes.items()
    ]
    rows = [
        (municipality, 2022, income)
        for municipality, income in list(incomes.items())[1:]
    ]
    rows += [
        (municipality, year, 0.0)
        for municipality in list(incomes)[1:]
        for year in (2010, 2024)
    ]
    census_df = spark.createDataFrame(
        rows, "id_municipio string, ano int, income double"
    )

    views = refine(municipios=results)
    forecast_df = forecast_with_external_sources(
        views.results(), views.students(), {"census": census_df}
    )
    predictions = forecast_df.toPandas()
    assert len(predictions) == len(incomes)
    enriched_mae = mean_absolute_error(
        predictions.predicted_rate, predictions.taxa_2024
    )
    assert enriched_mae < 0.1 * mean_absolute_error(
        predictions.baseline_rate, predictions.taxa_2024
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_census_and_social_features_improve_forecast(spark, data_root, scale):
    predictions = queries.enriched_rate_forecast(
        spark, str(data_root / scale)
    ).toPandas()
    assert (
        predictions.id_municipio.is_unique
        and predictions.predicted_rate.between(0, 100).all()
    )
    enriched_mae = mean_absolute_error(
        predictions.predicted_rate, predictions.taxa_2024
    )
    assert enriched_mae < mean_absolute_error(
        predictions.baseline_rate, predictions.taxa_2024
    )
    assert enriched_mae < mean_absolute_error(
        predictions.taxa_2023, predictions.taxa_2024
    )


def test_noise_features_do_not_degrade_forecast(spark, medium_data):
    views = Refinery.of(spark, medium_data)
    results = views.results(located=False)
    students = views.students(located=False)
    noise_cols = (
        (F.xxhash64("id_municipio", F.lit(n)) % 100).alias(f"noise{n}")
        for n in range(8)
    )
    sources = {"junk": results.select("id_municipio", "ano", *noise_cols)}
    predictions = forecast_with_external_sources(results, students, sources).toPandas()
    enriched_mae = mean_absolute_error(
        predictions.predicted_rate, predictions.taxa_2024
    )
    assert enriched_mae <= 1.005 * mean_absolute_error(
        predictions.baseline_rate, predictions.taxa_2024
    )


def test_risk_ranks_missed_targets_higher_and_is_calibrated(spark, lake, medium_data):
    scored = queries.target_miss_risk(spark, medium_data, lake).toPandas()
    missed = scored.risk[scored.missed].to_numpy()
    met = scored.risk[~scored.missed].to_numpy()
    assert (missed[:, None] > met).mean() >= 0.7
    assert scored.risk.between(0, 1).all()
    assert scored.risk.mean() == pytest.approx(scored.missed.mean(), abs=0.05)
    assert read_stored_column(lake, "target_miss_risk", "risk") == sorted(
        scored.risk, reverse=True
    )


def test_priority_is_risk_times_student_count(spark, lake, medium_data):
    ranked = queries.resource_priority(spark, medium_data, lake).toPandas()
    assert np.allclose(ranked.priority, ranked.risk * ranked.students)
    below_target = ranked.taxa_2024 < ranked.meta_2025
    assert ranked.risk[below_target].mean() > ranked.risk[~below_target].mean()

    expected_ranks = list(range(1, len(ranked) + 1))
    ordered = ranked.sort_values(["priority", "id_municipio"], ascending=[False, True])
    assert list(ordered.priority_rank) == expected_ranks
    assert (
        read_stored_column(lake, "resource_priority", "priority_rank") == expected_ranks
    )


@pytest.mark.parametrize("count", [1, 3])
def test_models_handle_minimal_training_data(spark, make_data, count):
    municipality_codes = [f"35{i:05}" for i in range(count)]
    results = [
        result(code, 120.0, year)
        for code in municipality_codes
        for year in (2023, 2024)
    ]
    data_dir = make_data(
        municipios=results, metas_municipios=map(target, municipality_codes)
    )
    forecast_df = queries.municipal_rate_forecast(spark, data_dir)
    assert collect_sorted(forecast_df, "predicted_rate") == [(100,)] * count
    for query in (queries.target_miss_risk, queries.resource_priority):
        risks = query(spark, data_dir).toPandas().risk
        assert len(risks) == count and risks.between(0, 0.5).all()


def test_clusters_are_compact_deterministic_and_ordered_by_rate(
    spark, lake, medium_data
):
    clustered_df = queries.vulnerability_clusters(spark, medium_data, lake)
    pdf = clustered_df.toPandas()
    scaled = (pdf[FEATURES] - pdf[FEATURES].mean()) / pdf[FEATURES].std(ddof=0)
    centroids = scaled.groupby(pdf.cluster_number).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4]
    assert centroids.taxa_alfabetizacao.is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) + 1 == pdf.cluster_number).mean() >= 0.99
    assert squared_distances.min(axis=1).sum() <= 0.3 * (scaled.to_numpy() ** 2).sum()

    assert collect_sorted(
        queries.vulnerability_clusters(spark, medium_data)
    ) == collect_sorted(clustered_df)
    cluster_sizes = read_stored_column(lake, "vulnerability_profiles", "municipalities")
    assert sorted(cluster_sizes) == sorted(pdf.cluster_number.value_counts())


@pytest.mark.parametrize("rates", [[50.0], [10.0] * 80 + [10.001, 10.002, 90.0]])
def test_up_to_k_distinct_points_get_separate_clusters(spark, make_data, rates):
    rate_by_municipality = {f"35{i:05}": rate for i, rate in enumerate(rates)}
    data_dir = make_data(
        municipios=[result(code, rate) for code, rate in rate_by_municipality.items()],
        alunos=[student(1, id_municipio=code) for code in rate_by_municipality],
    )
    clustered_df = queries.vulnerability_clusters(spark, data_dir)
    actual = set(collect_sorted(clustered_df, "cluster_number", "taxa_alfabetizacao"))
    assert actual == set(enumerate(sorted(set(rates)), start=1))
