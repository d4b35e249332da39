"""Fixed-point iteration over DataFrames with Anderson acceleration."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.operators.joins import broadcast_if_small
from cartilha.sources.scratch import materialize

HISTORY_SIZE = 6
MAX_STEPS = 1000
RIDGE_PENALTY = 1e-12


class ConvergenceError(RuntimeError):
    """Raised when the iteration does not converge within the step limit."""


def solve_fixed_point(
    keys: DataFrame,
    step_fn: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Iterate ``step_fn`` until no key's ``value`` changes by more than ``tolerance``.

    ``step_fn`` takes and returns the non-null key columns and ``value``, which starts at 0. Each
    iteration scans a large table, so the next input is the linear combination of recent outputs
    that minimizes the residual (Anderson acceleration; Walker and Ni, 2011). This converges in a
    few steps even where plain iteration needs thousands. If an accelerated step increases the
    residual, it is discarded in favor of a plain step.

    Values stay in materialized tables; only a few aggregates are collected per iteration.
    """
    key, history = keys.columns, _IterationHistory()
    state = materialize(keys)
    for iteration in range(max_steps):
        output_col, residual_col = f"output_{iteration}", f"move_{iteration}"
        current = broadcast_if_small(state.withColumn("value", history.best_mix()))
        updated = step_fn(current.select(*key, "value")).withColumnRenamed(
            "value", output_col
        )
        residual = F.coalesce(
            F.col(output_col) - F.col("value"), F.lit(float("nan"))
        ).alias(residual_col)
        retained_cols = [*key, *history.columns("output"), *history.columns("move")]
        candidate = materialize(
            updated.join(current, key).select(*retained_cols, output_col, residual)
        )

        dot_exprs = (
            F.sum(F.col(residual_col) * F.col(other))
            for other in [*history.columns("move"), residual_col]
        )
        max_residual, *dot_products = candidate.agg(
            F.max(F.abs(residual_col)), *dot_exprs
        ).first()
        if max_residual is None or max_residual <= tolerance:
            return candidate.select(*key, F.col(output_col).alias("value"))
        if history.accept(iteration, dot_products):
            state = candidate

    raise ConvergenceError(
        f"Values still moved by more than {tolerance} after {max_steps} steps"
    )


class _IterationHistory:
    """Recent iteration numbers and the Gram matrix of their residuals."""

    def __init__(self):
        self.numbers: list[int] = []
        self.products = np.empty((0, 0))

    def columns(self, prefix: str) -> list[str]:
        return [f"{prefix}_{iteration}" for iteration in self.numbers]

    def accept(self, iteration: int, dot_products: Sequence[float]) -> bool:
        """Record an iteration, unless it was accelerated and increased the residual norm."""
        if len(self.numbers) > 1 and not dot_products[-1] <= self.products[-1, -1]:
            self._keep_last(1)
            return False
        self.numbers.append(iteration)
        self.products = np.pad(self.products, (0, 1))
        self.products[-1, :] = self.products[:, -1] = dot_products
        self._keep_last(HISTORY_SIZE)
        return True

    def best_mix(self) -> Column:
        """Combine recent outputs with weights that sum to 1 and minimize the residual norm."""
        scale = 1 / np.sqrt(np.diag(self.products))
        normalized = self.products * np.outer(scale, scale) + RIDGE_PENALTY * np.eye(
            len(scale)
        )
        weights = scale * np.linalg.solve(normalized, scale)
        output_weights = zip(self.columns("output"), (weights / weights.sum()).tolist())
        return sum(
            (F.col(name) * weight for name, weight in output_weights), F.lit(0.0)
        )

    def _keep_last(self, count: int) -> None:
        self.numbers, self.products = (
            self.numbers[-count:],
            self.products[-count:, -count:],
        )
