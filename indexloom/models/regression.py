"""Linear and logistic regression on a few features, fitted from Spark aggregates.

Only a small matrix of sums is collected to the driver. Unlike a general-purpose solver, these fits
detect when there is no unique finite solution, so that a forecast can be null rather than arbitrary.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SINGULARITY_TOLERANCE = 1e-12
_CONVERGENCE_TOLERANCE = 1e-6
# A row counts as lying on a hyperplane if its distance is within this fraction of the maximum.
_SEPARATION_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature.

    ``coefficients`` is None if there is no unique finite solution.
    """

    features: Sequence[str]
    coefficients: np.ndarray | None

    def value(self) -> Column:
        """Return the linear predictor, or null if the model has no coefficients."""
        if self.coefficients is None:
            return F.lit(None).cast("double")
        return sum(
            float(c) * term
            for c, term in zip(self.coefficients, _design_columns(self.features))
        )

    def probability(self) -> Column:
        """Return the predicted probability for a logistic model."""
        return _sigmoid(self.value())


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearModel:
    """Fit ordinary least squares with an intercept in one pass. The input must not contain nulls."""
    gram, moment = _weighted_sums(df, features, F.lit(1.0), F.col(target))
    return LinearModel(features, _solve_symmetric(gram, moment))


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, max_passes: int = 200
) -> LinearModel:
    """Fit unpenalised logistic regression by Newton's method, with one data pass per iteration.

    There is no finite solution under complete or quasi-complete separation. The Newton step then
    tends towards the separating hyperplane's normal, so each iteration checks for that.

    Raises:
        ArithmeticError: if the fit neither converges nor proves unsolvable within ``max_passes``.
    """
    sign = F.when(F.col(label), 1.0).otherwise(-1.0)
    coefficients = np.zeros(len(features) + 1)
    best_loss = np.inf
    step = np.zeros_like(coefficients)
    for _ in range(max_passes):
        candidate = LinearModel(features, coefficients + step)
        margin = sign * candidate.value()
        error_probability = _sigmoid(-margin)
        row_loss = F.greatest(-margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
        step_margin = sign * LinearModel(features, step).value()
        extra_aggs = (F.sum(row_loss), F.min(step_margin), F.max(step_margin))
        hessian, gradient, loss, min_step_margin, max_step_margin = _weighted_sums(
            df,
            features,
            error_probability * _sigmoid(margin),
            sign * error_probability,
            *extra_aggs,
        )
        if (
            max_step_margin > 0
            and min_step_margin >= -_SEPARATION_TOLERANCE * max_step_margin
        ):
            return LinearModel(features, None)
        if loss > best_loss * (1 + 1e-12):
            step = step / 2
            continue
        coefficients = candidate.coefficients
        best_loss = loss
        step = _solve_symmetric(hessian, gradient)
        # A total loss below log(2), the loss of one row at p = 0.5, implies complete separation.
        if step is None or loss < np.log(2):
            return LinearModel(features, None)
        if (
            np.abs(step) <= _CONVERGENCE_TOLERANCE * (np.abs(coefficients) + 1e-3)
        ).all():
            return LinearModel(features, coefficients + step)
    raise ArithmeticError(
        f"The logistic fit has not settled after {max_passes} passes."
    )


def _design_columns(features: Sequence[str]) -> list[Column]:
    return [F.lit(1.0), *map(F.col, features)]


def _sigmoid(value: Column) -> Column:
    return 1 / (1 + F.exp(-value))


def _weighted_sums(
    df: DataFrame,
    features: Sequence[str],
    weight: Column,
    response: Column,
    *extra_aggs: Column,
) -> tuple[np.ndarray, ...]:
    """Return the sums of ``weight * x * x'`` and ``response * x``, followed by ``extra_aggs``.

    The results are NaN for empty input.
    """
    terms = _design_columns(features)
    weighted = df.withColumns({"_weight": weight, "_response": response})
    matrix, vector, *extra_values = weighted.agg(
        F.array(*[F.sum(F.col("_weight") * (x * y)) for x in terms for y in terms]),
        F.array(*[F.sum(F.col("_response") * x) for x in terms]),
        *extra_aggs,
    ).first()
    return (
        np.array(matrix, float).reshape(len(terms), -1),
        np.array(vector, float),
        *np.array(extra_values, float),
    )


def _solve_symmetric(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray | None:
    """Solve a symmetric system, or return None if it is singular regardless of feature scale."""
    if not np.isfinite(matrix).all() or (np.diag(matrix) <= 0).any():
        return None
    scale = np.sqrt(np.diag(matrix))
    scaled_matrix = matrix / np.outer(scale, scale)
    if np.linalg.eigvalsh(scaled_matrix)[0] < _SINGULARITY_TOLERANCE:
        return None
    return np.linalg.solve(scaled_matrix, vector / scale) / scale
