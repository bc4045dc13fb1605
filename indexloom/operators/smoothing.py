"""Exponential smoothing using cumulative sums.

Window functions cannot be recursive, but the sum of ``decay**(t - i) * x[i]`` equals ``decay**t``
times the cumulative sum of ``x[i] / decay**i``, and the common factor cancels in a ratio of two
such sums. The weights would overflow on a long series, so they reset in fixed-size blocks of rows
and each block carries forward the rescaled total of the previous block.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indexloom.functions.windows import date_ordered_window

# Weights grow by e**300 per block: well below overflow, yet enough that rows two blocks back
# have a relative weight below 1e-130.
_LOG_GROWTH_PER_BLOCK = 300


def with_decayed_ratios(
    df: DataFrame,
    ratios: Mapping[str, tuple[Column, Column]],
    period: int,
    key: str = "index_id",
) -> DataFrame:
    """Add a ratio of exponentially weighted sums, value over base, per ``name: (value, base)``.

    The weight at lag ``k`` is ``(1 - 1 / period)**k``. The ratio is forward-filled where the base
    is null or zero, and is null until ``period`` non-null values have been seen.
    """
    if period < 1:
        raise ValueError(f"The period must be at least 1, not {period}.")
    decay = 1 - 1 / period
    block_size = int(_LOG_GROWTH_PER_BLOCK / -math.log(decay)) if decay else 1
    offset = F.col("_position") % block_size
    terms = {
        f"_{name}_{suffix}": term
        for name, pair in ratios.items()
        for suffix, term in zip(("value", "base"), pair)
    }
    numbered = df.withColumns(
        {**terms, "_position": F.row_number().over(date_ordered_window(key)) - 1}
    )
    weighted = numbered.withColumns(
        {
            "_block": F.floor(F.col("_position") / block_size),
            "_weight": F.pow(decay, -offset),
        }
    )

    # Both windows need the same sort order, so Spark sorts only once.
    block_window = Window.partitionBy(key, "_block").orderBy("date")
    series_window = Window.partitionBy(key).orderBy("_block", "date")
    block_expanding = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    series_expanding = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    series_preceding = series_window.rowsBetween(Window.unboundedPreceding, -1)
    block_sums = {
        f"{term}_sum": F.sum(F.zeroifnull(F.col(term) * F.col("_weight"))).over(
            block_expanding
        )
        for term in terms
    }

    def compute_decayed_sum(term: str) -> Column:
        block_total = F.when(offset == block_size - 1, F.col(f"{term}_sum"))
        carry = (
            F.last(block_total, ignorenulls=True).over(series_preceding)
            * decay**block_size
        )
        return F.col(f"{term}_sum") + F.coalesce(carry, F.lit(0.0))

    raw_ratios, filled_ratios = {}, []
    for name in ratios:
        value, base = f"_{name}_value", f"_{name}_base"
        raw_ratios[name] = F.when(
            F.col(base) != 0,
            F.try_divide(compute_decayed_sum(value), compute_decayed_sum(base)),
        )
        last_ratio = F.last(name, ignorenulls=True).over(series_expanding)
        filled_ratios.append(
            F.when(F.count(value).over(series_expanding) >= period, last_ratio).alias(
                name
            )
        )
    return (
        weighted.withColumns(block_sums)
        .withColumns(raw_ratios)
        .select(*df.columns, *filled_ratios)
    )


def build_mean_ratio(value: Column) -> tuple[Column, Column]:
    """Return the ``(value, base)`` pair whose decayed ratio is the weighted mean of ``value``."""
    return value, F.when(value.isNotNull(), 1.0)


def with_exponential_mean(
    df: DataFrame,
    output_col: str,
    input_col: str,
    period: int = 14,
    key: str = "index_id",
) -> DataFrame:
    """Add the exponentially weighted mean of a column. Weights keep decaying across null rows."""
    return with_decayed_ratios(
        df, {output_col: build_mean_ratio(F.col(input_col))}, period, key
    )
