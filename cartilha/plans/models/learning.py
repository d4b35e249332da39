"""MLlib linear models with out-of-fold predictions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.operators.ordering import add_global_row_number
from cartilha.session import map_concurrently
from cartilha.sources.scratch import materialize

FOLDS = range(1, 6)
REGULARISATION = 0.01


def standardize_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale features to mean 0 and variance 1 over ``df``. Nulls and constant features become 0."""

    def compute_mean_and_stddev(feature: Column) -> Column:
        stddev = F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature))
        return F.struct(F.avg(feature), stddev)

    return [
        F.coalesce((feature - mean) / stddev, F.lit(0.0)) if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(
            features, df.agg(*map(compute_mean_and_stddev, features)).first()
        )
    ]


def assign_folds(df: DataFrame, id_column: str) -> DataFrame:
    """Add a ``fold_number`` column and materialize the result.

    Fold assignment depends only on the IDs, and fold sizes differ by at most one row.
    """
    numbered_df = add_global_row_number(
        df, "_turn", F.xxhash64(id_column), F.col(id_column)
    )
    fold_number = ((F.col("_turn") - 1) % len(FOLDS) + FOLDS.start).cast("int")
    return materialize(numbered_df.withColumn("fold_number", fold_number).drop("_turn"))


@dataclass(frozen=True)
class LogisticClassifier:
    """Logistic regression that predicts ``fallback`` when the training set is empty."""

    features: Sequence[Column]
    label: Column
    fallback: Column

    def fit(self, examples: DataFrame) -> Column:
        """Fit the model and return it as a column expression that scores any DataFrame inline."""
        if examples.isEmpty():
            return self.fallback
        scaled_features = standardize_features(examples, self.features)
        training_df = examples.select(
            array_to_vector(F.array(*scaled_features)).alias("features"),
            self.label.cast("double").alias("label"),
        )
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=REGULARISATION
        )
        model = estimator.fit(training_df)
        terms = (
            feature * float(weight)
            for feature, weight in zip(scaled_features, model.coefficients)
        )
        log_odds = sum(terms, F.lit(model.intercept))
        return 1 / (1 + F.exp(-log_odds))

    def cross_fit(self, examples: DataFrame) -> Column:
        """Return an expression that scores each row with a model trained only on other folds."""
        spark = examples.sparkSession
        fold_number = F.col("fold_number")
        models = map_concurrently(
            spark, lambda fold: self.fit(examples.filter(fold_number != fold)), FOLDS
        )
        return F.coalesce(
            *(F.when(fold_number == fold, model) for fold, model in models.items())
        )
