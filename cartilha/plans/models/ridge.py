"""Cross-fitted ridge regression in a single pass over the training data.

A linear fit needs only the Gram matrix (the sums of pairwise column products). It is aggregated
once per fold, so models can be fitted and evaluated on any folds without rescanning the data.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.plans.models.learning import FOLDS, REGULARISATION

# L2 penalties to try for the optional features, from strongest to weakest.
CANDIDATE_PENALTIES = (1.0, 0.1, REGULARISATION)
# Optional features are used only if they reduce the error by more than this many standard errors.
SIGNIFICANCE_THRESHOLD = 2.0


class FoldStatistics:
    """Gram matrices per ``fold_number`` of a constant 1, the label, features and non-null flags.

    Feature scaling and mean imputation use statistics from the training folds only.
    """

    def __init__(self, examples: DataFrame, features: Sequence[Column], label: Column):
        self.features = [feature.cast("double") for feature in features]
        filled_features = (F.coalesce(feature, F.lit(0.0)) for feature in self.features)
        non_null_flags = (
            feature.isNotNull().cast("double") for feature in self.features
        )
        gram_df = (
            examples.select(
                "fold_number",
                F.array(F.lit(1.0), label, *filled_features, *non_null_flags).alias(
                    "z"
                ),
            )
            .select("*", F.posexplode("z").alias("i", "a"))
            .select("fold_number", "i", "a", F.posexplode("z").alias("j", "b"))
            .groupBy("fold_number", "i", "j")
            .agg(F.sum(F.col("a") * F.col("b")))
        )
        matrix_size = 2 + 2 * len(features)
        self.sums = {fold: np.zeros((matrix_size, matrix_size)) for fold in FOLDS}
        for fold, i, j, value in gram_df.collect():
            self.sums[fold][i, j] = value

    def cross_fit(
        self, num_required: int, fallback: Column, try_others: bool = False
    ) -> Column:
        """Return an expression that scores each row with a model trained only on other folds.

        Uses the first ``num_required`` features. With ``try_others``, the remaining features are
        added if they significantly reduce cross-validation error within the training folds.
        Predicts ``fallback`` when there are no training rows.
        """
        fold_predictions = []
        for fold in FOLDS:
            training_grams = [
                gram
                for other_fold, gram in self.sums.items()
                if other_fold != fold and gram[0, 0]
            ]
            penalty = (
                self._chosen_penalty(training_grams, num_required)
                if try_others
                else None
            )
            prediction = (
                self._model(sum(training_grams), num_required, penalty)
                if training_grams
                else fallback
            )
            fold_predictions.append(F.when(F.col("fold_number") == fold, prediction))
        return F.coalesce(*fold_predictions)

    def _chosen_penalty(
        self, fold_grams: list[np.ndarray], num_required: int
    ) -> float | None:
        """Return the best penalty for the optional features, or None without a significant gain."""
        if len(fold_grams) < 3:
            return None

        def compute_fold_mse(penalty: float | None) -> np.ndarray:
            fits = (
                self._fit(sum(fold_grams) - holdout, num_required, penalty)
                for holdout in fold_grams
            )
            residual_weights = (
                np.r_[-label_mean, 1, -coefs, coefs * means]
                for label_mean, means, coefs in fits
            )
            return np.array(
                [
                    w @ holdout @ w / holdout[0, 0]
                    for w, holdout in zip(residual_weights, fold_grams)
                ]
            )

        best_penalty = min(
            CANDIDATE_PENALTIES, key=lambda penalty: compute_fold_mse(penalty).mean()
        )
        gains = compute_fold_mse(None) - compute_fold_mse(best_penalty)
        is_significant = gains.mean() > SIGNIFICANCE_THRESHOLD * gains.std(
            ddof=1
        ) / np.sqrt(len(gains))
        return best_penalty if is_significant else None

    def _fit(
        self, gram: np.ndarray, num_required: int, penalty: float | None
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Fit a ridge regression and return the label mean, feature means and coefficients."""
        num_features = len(self.features)
        row_count = gram[0, 0]
        means = gram[0, 2 : 2 + num_features] / np.maximum(
            gram[0, 2 + num_features :], 1
        )
        centering = np.hstack(
            [np.zeros((num_features, 2)), np.eye(num_features), -np.diag(means)]
        )
        covariance = centering @ gram @ centering.T / row_count
        variance = covariance.diagonal()
        is_required = np.arange(num_features) < num_required
        is_active = (variance > 1e-12 * (means**2 + 1)) & (
            is_required | (penalty is not None)
        )
        penalties = np.where(is_required, REGULARISATION, penalty or 0)
        penalized_cov = covariance + np.diag(variance * penalties)
        coefs = np.zeros(num_features)
        coefs[is_active] = np.linalg.solve(
            penalized_cov[is_active][:, is_active],
            (centering @ gram[1] / row_count)[is_active],
        )
        return gram[0, 1] / row_count, means, coefs

    def _model(
        self, gram: np.ndarray, num_required: int, penalty: float | None
    ) -> Column:
        label_mean, means, coefs = self._fit(gram, num_required, penalty)
        terms = (
            F.coalesce((feature - mean) * coef, F.lit(0.0))
            for feature, mean, coef in zip(
                self.features, means.tolist(), coefs.tolist()
            )
            if coef
        )
        return sum(terms, F.lit(float(label_mean)))
