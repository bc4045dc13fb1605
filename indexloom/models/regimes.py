"""Calm and turbulent regimes: a two-state hidden Markov model of each index's returns.

Returns follow a zero-mean Student's t distribution with one scale per regime. Its heavy tails
capture crashes without letting a single bad price dominate a regime. The scales and transition
probabilities are estimated by expectation-maximisation (Baum-Welch). All series in a batch are
concatenated and their forward-backward recursions run as prefix products of 2-by-2 matrices, which
avoids a Python loop over days or series.

Arrays are indexed by regime on their leading axes and by day or series on the last axis.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.operators.packing import Points, map_packed, pack_series

_SCHEMA = (
    "index_id bigint, date date, daily_return double, turbulent_probability double, "
    "calm_volatility double, turbulent_volatility double, "
    "calm_persistence double, turbulent_persistence double, converged boolean"
)
# A weak prior expressed as pseudo-counts: regimes last about 20 days, with squared scales of half
# and twice the baseline variance. It keeps short series from collapsing into a single regime.
_PRIOR_TRANSITION_COUNTS = np.array([[19.0, 1.0], [1.0, 19.0]])[:, :, None]
_PRIOR_SQUARED_SCALES = np.array([0.5, 2.0])[:, None]
_PRIOR_DAYS = 2.0
# The median of the square of a standard normal variable.
_CHI_SQUARE_MEDIAN = 0.455
# Relative tolerance for floating-point error when comparing scores.
_SCORE_TOLERANCE = 1e-13


class _EMStepResult(NamedTuple):
    """The result of one EM step.

    ``belief`` is the posterior probability of each regime per day. ``score`` is the log posterior
    of the input parameters per series. ``parameters`` holds the updated estimates per series: the
    logarithms of the two squared scales and the four transition probabilities.
    """

    belief: np.ndarray
    score: np.ndarray
    parameters: np.ndarray


def volatility_regimes(
    returns: DataFrame,
    *,
    degrees: float = 8.0,
    skip_unchanged: bool = True,
    tolerance: float = 1e-12,
    max_passes: int = 20_000,
) -> DataFrame:
    """Label every day 'calm' or 'turbulent', with the probability and the index's fitted parameters.

    Labels are smoothed over the full history, so they are retrospective and not forecasts. Days
    with a missing return are inferred from neighbouring days. A constant-price index is calm.

    Args:
        returns: ``daily_return`` per index and day.
        degrees: degrees of freedom of the t distribution, above 2; lower values give heavier tails.
        skip_unchanged: whether to treat a return of exactly 0 as missing. An unchanged close is more
            often a stale price than a calm day, and a run of stale prices would occupy one regime.
        tolerance: a series has converged once no parameter's relative change exceeds this value.
        max_passes: maximum number of EM steps. A series that has not converged by then is returned
            with ``converged`` false.
    """
    if degrees <= 2:
        raise ValueError(
            f"Returns with {degrees} degrees of freedom have no volatility."
        )

    def fit_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        points = Points.unpack(batch)
        series_idx = points.owners
        squares, base_variance = _scaled_squared_returns(points, skip_unchanged)
        parameters, converged = _fit_em(
            squares, points.lengths, degrees, tolerance, max_passes
        )
        posterior = _em_step(parameters, squares, points.lengths, degrees).belief
        squared_scales, transitions = _unpack_parameters(parameters)
        calm_vol, turbulent_vol = np.sqrt(
            squared_scales * base_variance * degrees / (degrees - 2)
        )
        return {
            "index_id": batch["index_id"].take(series_idx),
            "date": pa.array(points.days, pa.date32()),
            "daily_return": pa.array(points.values, from_pandas=True),
            "turbulent_probability": pa.array(
                np.where(base_variance[series_idx] > 0, posterior[1], 0)
            ),
            "calm_volatility": pa.array(calm_vol[series_idx]),
            "turbulent_volatility": pa.array(turbulent_vol[series_idx]),
            "calm_persistence": pa.array(transitions[0, 0, series_idx]),
            "turbulent_persistence": pa.array(transitions[1, 1, series_idx]),
            "converged": pa.array(converged[series_idx]),
        }

    estimates = map_packed(pack_series(returns), fit_batch, _SCHEMA)
    regime = F.when(F.col("turbulent_probability") > 0.5, "turbulent").otherwise("calm")
    return estimates.select(
        "index_id", "date", regime.alias("regime"), *estimates.columns[2:]
    )


def _scaled_squared_returns(
    points: Points, skip_unchanged: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return squared returns scaled by each series' baseline variance, and those variances.

    The baseline is a robust, median-based estimate. NaN marks a missing observation.
    """
    squares = points.values**2
    base_variance = np.zeros(len(points.lengths))
    for series_idx, series_squares in enumerate(np.split(squares, points.starts[1:])):
        if (nonzero := series_squares[series_squares > 0]).size:
            base_variance[series_idx] = np.median(nonzero) / _CHI_SQUARE_MEDIAN
    if skip_unchanged:
        squares[squares == 0] = np.nan
    return (
        squares / np.where(base_variance > 0, base_variance, np.nan)[points.owners],
        base_variance,
    )


def _fit_em(
    squares: np.ndarray,
    lengths: np.ndarray,
    degrees: float,
    tolerance: float,
    max_passes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return the parameters, calm regime first, and a convergence flag per series.

    Plain EM converges slowly, so this uses SQUAREM acceleration (Varadhan and Roland, 2008): after
    every two steps the parameters are extrapolated, and the result is accepted if it scores no
    worse. Converged series are excluded from later iterations.
    """
    prior = np.log(
        np.concatenate(
            [_PRIOR_SQUARED_SCALES, *_normalise_weights(_PRIOR_TRANSITION_COUNTS, 1)]
        )
    )
    parameters = np.repeat(prior, len(lengths), axis=-1)
    active = np.arange(len(lengths))
    for _ in range(max_passes // 3):
        run_em_step = partial(
            _em_step, squares=squares, lengths=lengths[active], degrees=degrees
        )
        current = parameters[:, active]
        first = run_em_step(current)
        second = run_em_step(first.parameters)
        step = first.parameters - current
        next_step = second.parameters - first.parameters
        curvature = next_step - step
        step_size = np.linalg.norm(step, axis=0) / (
            np.linalg.norm(curvature, axis=0) + 1e-16
        )
        candidate = run_em_step(
            current + np.clip(2 * step_size * step + step_size**2 * curvature, -1, 1)
        )
        is_accepted = candidate.score >= second.score - _SCORE_TOLERANCE * np.abs(
            second.score
        )

        is_active = np.abs(next_step).max(axis=0) > tolerance
        parameters[:, active] = np.where(
            is_accepted & is_active, candidate.parameters, second.parameters
        )
        active, squares = (
            active[is_active],
            squares[np.repeat(is_active, lengths[active])],
        )
        if not len(active):
            break

    swapped = np.concatenate([parameters[:2][::-1], parameters[2:][::-1]])
    ordered = np.where(parameters[0] > parameters[1], swapped, parameters)
    return ordered, ~np.isin(np.arange(len(lengths)), active)


def _unpack_parameters(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared scales and the transition matrix of each series."""
    return np.exp(parameters[:2]), _normalise_weights(
        np.exp(parameters[2:]).reshape(2, 2, -1), 1
    )


def _em_step(
    parameters: np.ndarray, squares: np.ndarray, lengths: np.ndarray, degrees: float
) -> _EMStepResult:
    """Compute the regime posteriors (E-step) and re-estimate the parameters (M-step)."""
    squared_scales, transitions = _unpack_parameters(parameters)
    starts = np.cumsum(lengths) - lengths
    observed = ~np.isnan(squares)
    squares = np.where(observed, squares, 0)

    def sum_by_series(daily_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(daily_values, starts, axis=-1)

    def repeat_per_day(series_values: np.ndarray) -> np.ndarray:
        return np.repeat(series_values, lengths, axis=-1)

    t_denominator = degrees + squares / repeat_per_day(squared_scales)
    log_squared_scales = repeat_per_day(np.log(squared_scales)) * observed
    log_density = -0.5 * (log_squared_scales + (degrees + 1) * np.log(t_denominator))
    density = np.exp(log_density - log_density.max(axis=0))
    step_matrices = repeat_per_day(transitions) * density
    # Identical rows reset the recursion at each series start, so no state leaks from the previous one.
    step_matrices[:, :, starts] = density[:, starts]

    forward = _prefix_products(step_matrices).sum(axis=0)
    backward = _prefix_products(step_matrices.transpose(1, 0, 2)[:, :, ::-1]).sum(
        axis=0
    )[:, ::-1]
    prev_forward = np.roll(forward, 1, axis=-1)
    next_backward = np.roll(backward, -1, axis=-1)
    pair_posterior = _normalise_weights(
        prev_forward[:, None] * step_matrices * next_backward, (0, 1)
    )
    posterior = pair_posterior.sum(axis=0)
    pair_posterior[:, :, starts] = 0

    likelihoods = (_normalise_weights(prev_forward, 0)[:, None] * step_matrices).sum(
        axis=(0, 1)
    )
    score = sum_by_series(np.log(likelihoods) + log_density.max(axis=0))
    score += (_PRIOR_TRANSITION_COUNTS * np.log(transitions)).sum(axis=(0, 1))
    score -= (
        _PRIOR_DAYS
        / 2
        * (np.log(squared_scales) + _PRIOR_SQUARED_SCALES / squared_scales).sum(axis=0)
    )

    weighted_squares = sum_by_series(
        posterior * squares * (degrees + 1) / t_denominator
    )
    expected_days = sum_by_series(posterior * observed)
    squared_scales = (weighted_squares + _PRIOR_DAYS * _PRIOR_SQUARED_SCALES) / (
        expected_days + _PRIOR_DAYS
    )
    transitions = _normalise_weights(
        sum_by_series(pair_posterior) + _PRIOR_TRANSITION_COUNTS, 1
    )
    return _EMStepResult(
        posterior, score, np.log(np.concatenate([squared_scales, *transitions]))
    )


def _normalise_weights(weights: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute cumulative matrix products, each up to a scale factor, with a pairwise prefix scan."""
    if matrices.shape[-1] == 1:
        return matrices

    def multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left = left[:, :, : right.shape[-1]]
        return _normalise_weights(
            left[:, :1] * right[0] + left[:, 1:] * right[1], (0, 1)
        )

    products = matrices.copy()
    products[:, :, 1::2] = _prefix_products(
        multiply(matrices[:, :, ::2], matrices[:, :, 1::2])
    )
    products[:, :, 2::2] = multiply(products[:, :, 1::2], matrices[:, :, 2::2])
    return products
