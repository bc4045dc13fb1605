"""Dashboard KPIs: return, volatility, Sharpe ratio, CAGR and drawdown.

The input is daily index rows with ``daily_return`` and ``drawdown_pct`` already computed over the
full history, so a period's first return and its drawdown peak may depend on earlier dates.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.functions.finance import (
    TRADING_DAYS_PER_YEAR,
    compound_annual_growth_rate,
    annualize,
)
from indexloom.functions.moments import pooled_stddev, pooled_mean, return_moments
from indexloom.operators.slicers import explode_by_period, expand_by_view


def compute_kpis(
    index_days: DataFrame, *keys: str, periods: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Compute the KPIs grouped by ``keys``; undefined values are null.

    The mean and sample standard deviation pool the daily returns of all indexes in a group, and the
    Sharpe ratio is their quotient, with no risk-free rate. ``cagr`` is the mean of the per-index
    growth rates. Annualised metrics assume ``periods`` trading days a year.
    """
    cagr = compound_annual_growth_rate(
        F.min_by("close", "date"),
        F.max_by("close", "date"),
        F.datediff(F.max("date"), F.min("date")),
    )
    per_index = index_days.groupBy(*dict.fromkeys([*keys, "index_id"])).agg(
        *return_moments(),
        cagr.alias("cagr"),
        F.min("drawdown_pct").alias("max_drawdown_pct"),
    )
    pooled = per_index.groupBy(*keys).agg(
        pooled_mean().alias("avg_daily_return"),
        pooled_stddev().alias("volatility"),
        F.avg("cagr").alias("cagr"),
        F.min("max_drawdown_pct").alias("max_drawdown_pct"),
    )
    sharpe = F.try_divide("avg_daily_return", "volatility")
    return pooled.select(
        *keys,
        "avg_daily_return",
        "volatility",
        annualize("volatility", periods).alias("annualized_volatility"),
        sharpe.alias("sharpe"),
        annualize(sharpe, periods).alias("annualized_sharpe"),
        "cagr",
        "max_drawdown_pct",
    )


def compute_period_kpis(index_days: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Compute the KPIs across all indexes for each period ending on ``as_of``."""
    return compute_kpis(explode_by_period(index_days, as_of), "period_code")


def compute_index_kpis(named_index_days: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Compute the KPIs per index for each period ending on ``as_of``."""
    # Grouping by index_id as well lets Spark reuse the partitioning of the upstream windows.
    keys = ("index_id", "index_name", "period_code")
    return compute_kpis(explode_by_period(named_index_days, as_of), *keys).drop(
        "index_id"
    )


def compute_view_kpis(index_days: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute the five KPIs shown in each saved view."""
    view_days = expand_by_view(index_days, selections)
    return compute_kpis(view_days, "view_id").drop(
        "annualized_volatility", "annualized_sharpe"
    )
