"""Datasets for the dashboard's six charts.

Charts for saved views take full histories and the output of ``slicers.resolve_view_selections``.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.functions.finance import is_deep
from indexloom.functions.numeric import relative_change
from indexloom.operators.correlation import correlate
from indexloom.operators.dimension import with_names
from indexloom.operators.packing import pack_series
from indexloom.operators.skew import salted_join
from indexloom.operators.slicers import (
    expand_packed_by_view,
    expand_by_view,
    filter_by_indexes,
    filter_by_period,
)

MONTHLY_RETURN_METHODS = {
    "sum": lambda: F.sum("daily_return"),
    "compound": lambda: F.product(1 + F.col("daily_return")) - 1,
    "first_to_last": lambda: relative_change(
        F.max_by("close", "date"), F.min_by("close", "date")
    ),
}


def close_performance(prices: DataFrame, selections: DataFrame) -> DataFrame:
    """Align each view's closes on a common date axis, with null where an index did not trade.

    Dates are unique within each series and axis, so array sizes are bounded by the date range.
    The arrays are only exploded into the full grid after the last shuffle.
    """
    view_series = expand_packed_by_view(pack_series(prices, "close"), selections)
    date_axes = (
        view_series.select("view_id", F.explode("days").alias("day"))
        .groupBy("view_id")
        .agg(F.collect_set("day").alias("axis"))
    )
    # The series' own dates come first, so arrays_zip pads the remaining dates with null closes.
    days = F.array_union("days", "axis").alias("day")
    cells = F.inline(F.arrays_zip(days, F.col("values").alias("close")))
    return (
        salted_join(view_series, date_axes, "view_id", spread_by=["index_name"])
        .select("view_id", "index_name", cells)
        .select(
            "view_id", F.date_from_unix_date("day").alias("date"), "index_name", "close"
        )
    )


def close_table(named_prices: DataFrame, index_names: Sequence[str]) -> DataFrame:
    """Pivot closes to wide format, with one row per date and one column per selected index."""
    selected_prices = filter_by_indexes(named_prices, index_names)
    return (
        selected_prices.groupBy("date")
        .pivot("index_name", list(index_names))
        .agg(F.max("close"))
    )


def correlation_matrix(returns: DataFrame, selections: DataFrame) -> DataFrame:
    """Build each view's symmetric return correlation matrix in long format, diagonal included."""
    packed = expand_packed_by_view(pack_series(returns), selections)
    triangle = correlate(packed, "index_name", within="view_id", with_self=True)
    cells = [
        F.struct(F.col(row).alias("index_a"), F.col(column).alias("index_b"))
        for row, column in (("a", "b"), ("b", "a"))
    ]
    return triangle.select(
        "view_id", F.inline(F.array_distinct(F.array(*cells))), "correlation"
    )


def volatility_series(daily_metrics: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the rolling 30-day volatility series for each view."""
    return expand_by_view(daily_metrics, selections).select(
        "view_id", "index_name", "date", "volatility_30d"
    )


def drawdown_series(drawdowns: DataFrame, indexes: DataFrame) -> DataFrame:
    """Return the running peak and drawdown per index and date, flagging drawdowns beyond 10%."""
    return (
        with_names(drawdowns, indexes)
        .select("index_name", "date", "close", "peak_close", "drawdown_pct")
        .withColumn("is_deep", is_deep("drawdown_pct"))
    )


def monthly_return_grid(
    returns: DataFrame, indexes: DataFrame, method: str = "sum"
) -> DataFrame:
    """Return one row per index and year, with monthly returns in columns ``m01`` to ``m12``.

    The ``sum`` and ``compound`` methods aggregate daily returns. ``first_to_last`` is the change
    from the month's first close to its last; it only needs prices and tolerates duplicate rows.
    """
    if method not in MONTHLY_RETURN_METHODS:
        raise ValueError(
            f"Unknown method {method!r}; choose from {list(MONTHLY_RETURN_METHODS)}."
        )
    monthly_returns = returns.groupBy(
        "index_id", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(MONTHLY_RETURN_METHODS[method]().alias("value"))
    month_columns = [
        F.max(F.when(F.col("month") == month, F.col("value"))).alias(f"m{month:02}")
        for month in range(1, 13)
    ]
    grid = monthly_returns.groupBy("index_id", "year").agg(*month_columns)
    return with_names(grid, indexes).select(
        "index_name", *grid.drop("index_id").columns
    )


def return_histogram(
    returns: DataFrame,
    as_of: dt.date | None,
    period_code: str = "5Y",
    bin_width: float = 0.005,
) -> DataFrame:
    """Count a period's daily returns per bin, omitting empty bins. Outliers are not clipped."""
    bin_no = F.col("bin_no")
    return (
        filter_by_period(returns, period_code, as_of)
        .where(F.isnotnull("daily_return"))
        .groupBy(F.floor(F.col("daily_return") / bin_width).alias("bin_no"))
        .agg(F.count("*").alias("day_count"))
        .select(
            "bin_no",
            (bin_no * bin_width).alias("bin_start"),
            ((bin_no + 1.0) * bin_width).alias("bin_end"),
            "day_count",
        )
    )
