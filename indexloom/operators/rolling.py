"""Rolling means, standard deviations and covariances over full trailing windows.

Spark re-aggregates a sliding frame for every row, so a 30-row window costs 30 steps per row. This
module merges five rows into a block and six adjacent blocks into the window, which takes nine lags.
Differencing cumulative sums would be cheaper still, but one extreme outlier would reduce the
precision of every later value. Any window that contains a null evaluates to null.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_rolling_means(
    df: DataFrame, column: str, window_sizes: Mapping[str, int], key: str = "index_id"
) -> DataFrame:
    """Add a rolling mean of ``column`` for each output name and size in ``window_sizes``."""
    df = df.withColumns(dict.fromkeys(window_sizes, F.col(column)))
    for level_offsets in zip(*map(_get_merge_offsets, window_sizes.values())):
        sums = {
            name: _lagged_sum_sql(name, offsets, key)
            for name, offsets in zip(window_sizes, level_offsets)
        }
        df = _with_expressions(df, sums)
    return df.withColumns(
        {name: F.col(name) / size for name, size in window_sizes.items()}
    )


def with_rolling_covariances(
    df: DataFrame,
    column_pairs: Mapping[str, tuple[str, str]],
    size: int,
    key: str = "index_id",
) -> DataFrame:
    """Add the sample covariance of each pair of columns over the last ``size`` rows.

    Blocks are merged using their means and co-moments (Chan, Golub and LeVeque, 1983). Means are
    taken relative to the latest block's mean, so a constant column gives exactly 0.
    """
    mean_cols = {
        column: f"_mean_{column}" for pair in column_pairs.values() for column in pair
    }
    merged = df.withColumns({mean: F.col(column) for column, mean in mean_cols.items()})
    merged = merged.withColumns(dict.fromkeys(column_pairs, F.lit(0.0)))
    for offsets in filter(None, _get_merge_offsets(size)):
        num_blocks, block_size = len(offsets) + 1, offsets.step
        delta_cols = {
            column: [f"_gap_{offset}_{column}" for offset in offsets]
            for column in mean_cols
        }
        delta_exprs = {
            delta: f"{_lag_sql(mean, offset, key)} - `{mean}`"
            for column, mean in mean_cols.items()
            for delta, offset in zip(delta_cols[column], offsets)
        }
        within_block = {
            name: _lagged_sum_sql(name, offsets, key)
            for name in column_pairs
            if block_size > 1
        }

        delta_sums = {
            column: "(`" + "` + `".join(names) + "`)"
            for column, names in delta_cols.items()
        }
        pooled = {
            mean: f"`{mean}` + {delta_sums[column]} / {num_blocks}"
            for column, mean in mean_cols.items()
        }
        for name, (x, y) in column_pairs.items():
            products = " + ".join(
                f"`{dx}` * `{dy}`" for dx, dy in zip(delta_cols[x], delta_cols[y])
            )
            between_block = (
                f"{products} - {delta_sums[x]} * {delta_sums[y]} / {num_blocks}"
            )
            pooled[name] = f"`{name}` + {block_size} * ({between_block})"
        merged = _with_expressions(
            _with_expressions(merged, delta_exprs | within_block), pooled
        )
    covariances = [
        F.try_divide(name, F.lit(size - 1)).alias(name) for name in column_pairs
    ]
    return merged.select(*df.drop(*column_pairs).columns, *covariances)


def with_rolling_deviations(
    df: DataFrame, column: str, window_sizes: Mapping[str, int], key: str = "index_id"
) -> DataFrame:
    """Add a rolling sample standard deviation for each output name and size in ``window_sizes``."""
    for name, size in window_sizes.items():
        df = with_rolling_covariances(df, {name: (column, column)}, size, key)
    return df.withColumns({name: F.sqrt(name) for name in window_sizes})


def _get_merge_offsets(size: int) -> tuple[range, range]:
    """Return the lag offsets for merging rows into a block, and blocks into the window."""
    if size < 1:
        raise ValueError(f"A window needs at least one row, not {size}.")
    block_size = max(
        divisor for divisor in range(1, math.isqrt(size) + 1) if size % divisor == 0
    )
    return range(1, block_size), range(block_size, size, block_size)


def _lag_sql(column: str, offset: int, key: str) -> str:
    return f"lag(`{column}`, {offset}) OVER (PARTITION BY `{key}` ORDER BY date)"


def _lagged_sum_sql(column: str, offsets: range, key: str) -> str:
    return " + ".join(
        [f"`{column}`", *(_lag_sql(column, offset, key) for offset in offsets)]
    )


def _with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})
