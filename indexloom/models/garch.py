"""GARCH(1,1) with variance targeting, fitted independently for each index.

With ``v`` the mean squared return, the variance ``h`` is initialised to ``v`` and updated to
``v * (1 - alpha - beta) + alpha * r**2 + beta * h``. The loss is the mean of ``ln h + r**2 / h``.
A single bad price can give the loss several local minima, so the fit uses an exhaustive grid search.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.operators.packing import Points, map_packed, pack_series

_FIT_COLUMNS = ("mean_square", "alpha", "beta", "loss", "next_volatility")
# Variances are multiplied in blocks of this many days, so each block needs only one logarithm.
_DAYS_PER_LOG = 32


def garch_volatility(
    returns: DataFrame, min_returns: int = 250, grid_size: int = 100
) -> DataFrame:
    """Fit each index on a grid with spacing ``1 / grid_size`` and forecast next-day volatility.

    Indexes with fewer than ``min_returns`` returns, or with only zero returns, are excluded.
    """

    def fit_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        points = Points.unpack(batch)
        fits = [
            _fit_grid_search(series, grid_size)
            for series in np.split(points.values, points.starts[1:])
        ]
        return {
            "index_id": batch["index_id"],
            "return_count": pa.array(points.lengths, pa.int64()),
            **{
                name: pa.array(values) for name, values in zip(_FIT_COLUMNS, zip(*fits))
            },
        }

    packed = pack_series(returns.where(F.isnotnull("daily_return"))).where(
        (F.size("values") >= min_returns) & F.exists("values", lambda value: value != 0)
    )
    fields = ", ".join(f"{name} double" for name in _FIT_COLUMNS)
    return map_packed(
        packed, fit_batch, f"index_id bigint, return_count bigint, {fields}"
    )


def _fit_grid_search(returns: np.ndarray, grid_size: int) -> tuple[float, ...]:
    """Fit one series by vectorised grid search, with variances scaled by the mean squared return."""
    grid_indices = np.arange(grid_size)
    alpha, beta = (
        np.argwhere(np.add.outer(grid_indices, grid_indices) < grid_size).T / grid_size
    )
    omega = 1 - alpha - beta
    mean_square = np.mean(returns**2)
    squared_returns = returns**2 / mean_square

    variance = np.ones_like(omega)
    total_loss = np.zeros_like(omega)
    for start in range(0, len(squared_returns), _DAYS_PER_LOG):
        variance_product = np.ones_like(omega)
        for squared_return in squared_returns[start : start + _DAYS_PER_LOG].tolist():
            variance_product *= variance
            total_loss += squared_return / variance
            variance *= beta
            variance += omega
            variance += alpha * squared_return
        total_loss += np.log(variance_product)

    best = total_loss.argmin()
    loss = total_loss[best] / len(squared_returns) + np.log(mean_square)
    return (
        mean_square,
        alpha[best],
        beta[best],
        loss,
        np.sqrt(variance[best] * mean_square),
    )
